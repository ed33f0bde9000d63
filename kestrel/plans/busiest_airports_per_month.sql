WITH ends AS (
    SELECT Month, Origin AS iata FROM flights
    UNION ALL
    SELECT Month, Dest AS iata FROM flights
),
counts AS (
    SELECT Month, iata, count(*) AS cnt FROM ends
    WHERE iata IN (SELECT iata FROM airports) GROUP BY Month, iata
),
ranked AS (
    SELECT Month, CAST(row_number() OVER (PARTITION BY Month ORDER BY cnt DESC, iata) AS INTEGER) AS rank,
           iata, cnt
    FROM counts
)
SELECT Month, rank, iata, cnt FROM ranked WHERE rank <= 5
