WITH per AS (
    SELECT Month, Origin, Dest, count(*) AS flights FROM flights GROUP BY Month, Origin, Dest
),
ranked AS (
    SELECT Month, CAST(row_number() OVER (PARTITION BY Month ORDER BY flights DESC, Origin, Dest) AS INTEGER) AS rank,
           Origin, Dest, flights
    FROM per
)
SELECT Month, rank, Origin, Dest, flights FROM ranked WHERE rank <= 5
