WITH parsed AS (
  SELECT line_no, regexp_extract(line, '^\[([-+0-9.eE]+),\[([-+0-9.eE]+),([-+0-9.eE]+)\],\[([-+0-9.eE]+),([-+0-9.eE]+)\],([-+0-9.eE]+)\]$', ['label', 'p0', 'p1', 'raw0', 'raw1', 'prediction']) AS f
  FROM score_dump
), customers AS (
  SELECT line_no, TRY_CAST(f.label AS DOUBLE) AS label, TRY_CAST(f.raw1 AS DOUBLE) AS raw1 FROM parsed
), ranked AS (
  SELECT label, row_number() OVER (ORDER BY raw1 DESC, line_no) AS r, count(*) OVER () AS n
  FROM customers WHERE label IN (0, 1) AND raw1 IS NOT NULL
), bands AS (
  SELECT CAST((10 * r + n - 1) // n AS INTEGER) AS band, count(*) AS customers, CAST(sum(label) AS BIGINT) AS responders
  FROM ranked GROUP BY 1
), shares AS (
  SELECT *, sum(responders) OVER (ORDER BY band) / nullif(sum(responders) OVER (), 0) AS cum_share,
    sum(customers) OVER (ORDER BY band) / sum(customers) OVER () AS reached
  FROM bands
)
SELECT band, customers, responders, CAST(cum_share AS DOUBLE) AS cum_share, CAST(cum_share / reached AS DOUBLE) AS lift FROM shares
