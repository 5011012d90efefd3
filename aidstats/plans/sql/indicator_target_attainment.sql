-- indicator_target_attainment: the analysis's result stated over the raw tables.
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
  FROM indicator_directions)
SELECT c.id, CAST(year(month) + CASE WHEN month(month) > 10 THEN 1 ELSE 0 END AS INTEGER) AS staggered_year, direction,
       count(*) AS months, count(acceptedvalue) AS reported,
       CASE direction WHEN 'Up' THEN count(*) FILTER (acceptedvalue >= targetmmr)
                      WHEN 'Down' THEN count(*) FILTER (acceptedvalue <= targetmmr) END AS met,
       met / count(*) AS share
FROM cur c LEFT JOIN dir d ON c.id = d.id WHERE targetmmr IS NOT NULL GROUP BY c.id, staggered_year, direction
