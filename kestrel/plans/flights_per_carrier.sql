SELECT c.cnt, c.code, k.description
FROM (SELECT UniqueCarrier AS code, count(*) AS cnt FROM flights GROUP BY UniqueCarrier) c
JOIN carriers k ON c.code = k.code
ORDER BY c.cnt DESC, c.code
