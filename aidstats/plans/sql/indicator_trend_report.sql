-- indicator_trend_report: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY retrieved_at DESC NULLS LAST,
            acceptedvalue DESC NULLS LAST, valuedate DESC NULLS LAST) AS rn
  FROM iv WHERE month IS NOT NULL),
cur AS (SELECT id, month, acceptedvalue, targetmmr FROM ranked WHERE rn = 1),
dir AS (
  SELECT id, CASE lower(trim(desired_direction)) WHEN 'up' THEN 'Up' WHEN 'down' THEN 'Down' END AS direction
  FROM indicator_directions),
vals AS (
  SELECT id, year(month) AS y, month(month) AS m, acceptedvalue AS v FROM cur WHERE acceptedvalue IS NOT NULL
  QUALIFY month > max(month) OVER (PARTITION BY id) - INTERVAL 60 MONTH),
pairs AS (
  SELECT a.id, (b.v - a.v) / (b.y - a.y) AS slope FROM vals a JOIN vals b ON a.id = b.id AND a.m = b.m AND a.y < b.y),
slopes AS (SELECT id, median(slope) AS slope, count(*) FILTER (slope > 0) - count(*) FILTER (slope < 0) AS s FROM pairs GROUP BY id),
months AS (SELECT id, m, count(*) AS n FROM vals GROUP BY ALL),
ties AS (SELECT id, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM (SELECT id, m, v, count(*) AS t FROM vals GROUP BY ALL) GROUP BY id),
tests AS (
  SELECT id, CAST(sum(n) AS BIGINT) AS months, (sum(n * (n - 1) * (2 * n + 5)) - any_value(tied)) / 18 AS variance
  FROM months JOIN ties USING (id) GROUP BY id),
found AS (
  SELECT t.id, months, slope, CASE WHEN s > 0 THEN (s - 1) / sqrt(variance) WHEN s < 0 THEN (s + 1) / sqrt(variance) ELSE 0.0 END AS z
  FROM tests t LEFT JOIN slopes USING (id))
SELECT f.id, months, slope, z, CASE WHEN z > 1.96 THEN 'Up' WHEN z < -1.96 THEN 'Down' ELSE 'Neutral' END AS trend, direction AS desired,
       CASE WHEN trend <> 'Neutral' THEN trend = direction END AS favourable
FROM found f LEFT JOIN dir d ON f.id = d.id
