WITH moves AS (
    SELECT Origin AS iata FROM flights WHERE Month BETWEEN 6 AND 8
    UNION ALL
    SELECT Dest AS iata FROM flights WHERE Month BETWEEN 6 AND 8
),
counts AS (SELECT iata, count(*) AS cnt FROM moves WHERE iata IN (SELECT iata FROM airports) GROUP BY iata)
SELECT iata, CAST(cnt AS DOUBLE) AS est_cnt FROM counts ORDER BY cnt DESC, iata LIMIT 5
