WITH dump AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 1) AS DOUBLE) END AS label,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 2) AS DOUBLE) END AS p0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 3) AS DOUBLE) END AS p1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 4) AS DOUBLE) END AS raw0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 5) AS DOUBLE) END AS raw1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 6) AS DOUBLE) END AS prediction
    FROM score_dump
), cells AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM dump
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn
FROM cells
