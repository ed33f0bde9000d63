SELECT c.code, c.Month, c.cnt, k.description
FROM (SELECT UniqueCarrier AS code, Month, count(*) AS cnt FROM flights GROUP BY UniqueCarrier, Month) c
LEFT JOIN carriers k ON c.code = k.code
