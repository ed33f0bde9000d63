WITH timed AS (
  SELECT *,
    CASE WHEN CRSArrTime BETWEEN 1 AND 2400 AND CRSArrTime % 100 < 60 THEN CRSArrTime // 100 * 60 + CRSArrTime % 100 END AS due,
    CASE WHEN CRSDepTime BETWEEN 1 AND 2400 AND CRSDepTime % 100 < 60 THEN CRSDepTime // 100 * 60 + CRSDepTime % 100 END AS leaves
  FROM flights
), pairs AS (
  SELECT a.Dest AS airport, coalesce(b.leaves - a.due + b.DepDelay - a.ArrDelay < 30, true) AS missed
  FROM timed a JOIN timed b
    ON a.Year = b.Year AND a.Month = b.Month AND a.DayofMonth = b.DayofMonth AND a.Dest = b.Origin
  WHERE a.due > a.leaves AND b.Dest <> a.Origin AND b.leaves - a.due BETWEEN 45 AND 180
)
SELECT airport, count(*) AS connections, count(*) FILTER (missed) AS missed,
  count(*) FILTER (missed) / count(*) AS missed_share
FROM pairs GROUP BY airport
