WITH stored AS (
  SELECT * FROM flights WHERE Month NOT BETWEEN 6 AND 8
  UNION ALL
  SELECT DISTINCT * FROM flights WHERE Month BETWEEN 6 AND 8
), copies AS (SELECT *, count(*) AS copies FROM stored GROUP BY ALL)
SELECT Year, Month, CAST(sum(copies) AS BIGINT) AS flights, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM copies GROUP BY Year, Month
