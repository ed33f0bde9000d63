WITH per AS (
    SELECT UniqueCarrier AS code, Month, count(*) AS flights,
           CAST(sum(coalesce(Cancelled, 0)) AS BIGINT) AS cancelled,
           avg(ArrDelay) AS avg_arr_delay, avg(DepDelay) AS avg_dep_delay
    FROM flights GROUP BY UniqueCarrier, Month
)
SELECT p.code, p.Month, p.flights, p.cancelled, p.cancelled / p.flights AS cancel_share,
       p.avg_arr_delay, p.avg_dep_delay, k.description
FROM per p LEFT JOIN carriers k ON p.code = k.code
