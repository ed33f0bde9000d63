WITH ends AS (
    SELECT Origin AS code, 1 AS dep, 0 AS arr FROM flights
    UNION ALL
    SELECT Dest AS code, 0 AS dep, 1 AS arr FROM flights
),
per_code AS (
    SELECT code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM ends GROUP BY code
)
SELECT code, departures, arrivals, departures + arrivals AS movements,
       CAST(row_number() OVER (ORDER BY departures + arrivals DESC, code) AS INTEGER) AS rank
FROM per_code
