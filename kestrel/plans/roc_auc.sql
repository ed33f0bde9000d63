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
),
params AS (SELECT D, P, N, floor(D / 250) AS g FROM totals),
grouped AS (
    SELECT CASE WHEN p.g < 2 THEN r.d - 1 ELSE floor((r.d - 1) / p.g) END AS grp, r.cum_pos, r.cum_neg
    FROM ranked r, params p
),
middle AS (
    SELECT CAST(grp + 1 AS INTEGER) AS point, max(cum_neg) AS cn, max(cum_pos) AS cp FROM grouped GROUP BY grp
),
points AS (
    SELECT m.point,
           CASE WHEN p.N > 0 AND p.P > 0 THEN m.cn / p.N END AS fpr,
           CASE WHEN p.N > 0 AND p.P > 0 THEN m.cp / p.P END AS tpr
    FROM middle m, params p
    UNION ALL
    SELECT 0, CASE WHEN N > 0 AND P > 0 THEN 0.0 END, CASE WHEN N > 0 AND P > 0 THEN 0.0 END FROM params
    UNION ALL
    SELECT CAST(CASE WHEN g < 2 THEN D ELSE ceil(D / g) END + 1 AS INTEGER),
           CASE WHEN N > 0 AND P > 0 THEN 1.0 END, CASE WHEN N > 0 AND P > 0 THEN 1.0 END FROM params
),
steps AS (
    SELECT (fpr - lag(fpr) OVER (ORDER BY point)) * (tpr + lag(tpr) OVER (ORDER BY point)) / 2 AS a FROM points
)
SELECT sum(a) AS auc FROM steps
