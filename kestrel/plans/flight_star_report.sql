WITH per_carrier AS (SELECT UniqueCarrier AS code, count(*) AS cnt FROM flights GROUP BY UniqueCarrier),
q1 AS (
    SELECT 'q1' AS query, CAST(row_number() OVER (ORDER BY c.cnt DESC, c.code) AS INTEGER) AS rank,
           c.cnt, c.code, k.description
    FROM per_carrier c JOIN carriers k ON c.code = k.code
),
city AS (SELECT iata FROM airports WHERE city = 'New York'),
q2 AS (
    SELECT 'q2' AS query, 1 AS rank,
           CAST((SELECT count(*) FROM flights WHERE Month = 6 AND Origin IN (SELECT iata FROM city))
              + (SELECT count(*) FROM flights WHERE Month = 6 AND Dest IN (SELECT iata FROM city)) AS BIGINT) AS cnt,
           CAST(NULL AS VARCHAR) AS code, CAST(NULL AS VARCHAR) AS description
),
moves AS (
    SELECT Origin AS iata FROM flights WHERE Month BETWEEN 6 AND 8
    UNION ALL
    SELECT Dest AS iata FROM flights WHERE Month BETWEEN 6 AND 8
),
summer AS (SELECT iata, count(*) AS cnt FROM moves WHERE iata IN (SELECT iata FROM airports) GROUP BY iata),
q3 AS (
    SELECT 'q3' AS query, CAST(row_number() OVER (ORDER BY cnt DESC, iata) AS INTEGER) AS rank, cnt,
           iata AS code, CAST(NULL AS VARCHAR) AS description
    FROM summer ORDER BY cnt DESC, iata LIMIT 5
),
top AS (SELECT * FROM per_carrier ORDER BY cnt DESC, code LIMIT 1),
q4 AS (
    SELECT 'q4' AS query, 1 AS rank, top.cnt, top.code, k.description
    FROM top JOIN carriers k ON top.code = k.code
)
SELECT * FROM q1 UNION ALL SELECT * FROM q2 UNION ALL SELECT * FROM q3 UNION ALL SELECT * FROM q4
