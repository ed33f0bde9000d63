WITH city AS (SELECT iata FROM airports WHERE city = 'New York')
SELECT CAST(count(*) AS BIGINT) AS cnt FROM flights
WHERE Month = 6 AND (Origin IN (SELECT iata FROM city) OR Dest IN (SELECT iata FROM city))
