WITH dump AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 1) AS DOUBLE) END AS label,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 2) AS DOUBLE) END AS p0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 3) AS DOUBLE) END AS p1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 4) AS DOUBLE) END AS raw0,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 5) AS DOUBLE) END AS raw1,
           CASE WHEN regexp_full_match(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$') THEN TRY_CAST(regexp_extract(line, '^\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],\[([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\],([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\]$', 6) AS DOUBLE) END AS prediction
    FROM score_dump
), per_score AS (
    SELECT raw1 AS score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM dump WHERE label IN (0, 1) AND raw1 IS NOT NULL GROUP BY raw1
),
ranked AS (
    SELECT score, pos, neg,
           sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos,
           sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_neg,
           row_number() OVER (ORDER BY score DESC) AS d,
           sum(pos) OVER () AS P, sum(neg) OVER () AS N, count(*) OVER () AS D
    FROM per_score
),
totals AS (
    SELECT count(*) AS D, coalesce(sum(pos), 0) AS P, coalesce(sum(neg), 0) AS N FROM per_score
)
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * (cum_pos - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * CAST(max(N) AS DOUBLE)) END AS auc
FROM ranked
