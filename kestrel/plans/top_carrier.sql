WITH counts AS (SELECT UniqueCarrier AS code, count(*) AS cnt FROM flights GROUP BY UniqueCarrier),
top AS (SELECT * FROM counts ORDER BY cnt DESC, code LIMIT 1)
SELECT top.cnt, top.code, k.description FROM top JOIN carriers k ON top.code = k.code
