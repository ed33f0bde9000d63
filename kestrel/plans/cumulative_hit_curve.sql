WITH dump AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 1) AS DOUBLE) END AS label,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 2) AS DOUBLE) END AS p0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 3) AS DOUBLE) END AS p1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 4) AS DOUBLE) END AS raw0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 5) AS DOUBLE) END AS raw1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 6) AS DOUBLE) END AS prediction
    FROM score_dump
),
run AS (
    SELECT row_number() OVER (ORDER BY line_no) AS row_num,
           sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS tp,
           sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS fp,
           count(*) OVER () AS n
    FROM dump
),
checkpoints AS (
    SELECT row_num, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp FROM run
    WHERE row_num % (CAST(floor(n * 0.05) AS BIGINT) + 2) = 0
)
SELECT row_num, tp, fp,
       CASE WHEN max(tp) OVER () > 0 THEN tp / max(tp) OVER () END AS tp_share,
       CASE WHEN max(fp) OVER () > 0 THEN fp / max(fp) OVER () END AS fp_share
FROM checkpoints
