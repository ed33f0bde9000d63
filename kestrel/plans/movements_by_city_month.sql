WITH ends AS (
    SELECT Month, Origin AS iata FROM flights
    UNION ALL
    SELECT Month, Dest AS iata FROM flights
)
SELECT a.city, e.Month, count(*) AS cnt FROM ends e JOIN airports a ON e.iata = a.iata
GROUP BY a.city, e.Month
