WITH dump AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 1) AS DOUBLE) END AS label,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 2) AS DOUBLE) END AS p0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 3) AS DOUBLE) END AS p1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 4) AS DOUBLE) END AS raw0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 5) AS DOUBLE) END AS raw1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 6) AS DOUBLE) END AS prediction
    FROM score_dump
)
SELECT avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) AS error
FROM dump WHERE label IS NOT NULL AND prediction IS NOT NULL
