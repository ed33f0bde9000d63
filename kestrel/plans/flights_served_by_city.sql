WITH city AS (SELECT iata FROM airports WHERE city = 'New York')
SELECT CAST(
    (SELECT count(*) FROM flights WHERE Month = 6 AND Origin IN (SELECT iata FROM city))
  + (SELECT count(*) FROM flights WHERE Month = 6 AND Dest IN (SELECT iata FROM city)) AS BIGINT) AS cnt
