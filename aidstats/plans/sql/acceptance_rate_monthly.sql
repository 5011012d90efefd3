-- acceptance_rate_monthly: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY retrieved_at DESC NULLS LAST,
            acceptedvalue DESC NULLS LAST, valuedate DESC NULLS LAST, agency DESC NULLS LAST,
            indicator DESC NULLS LAST, description DESC NULLS LAST, targetmmr DESC NULLS LAST) AS rn
  FROM iv WHERE month IS NOT NULL),
versions AS (
  SELECT id, month, count(DISTINCT retrieved_at) AS versions FROM iv WHERE month IS NOT NULL GROUP BY id, month),
cur AS (
  SELECT r.id, r.month, r.agency, r.indicator, r.description, r.acceptedvalue, r.targetmmr,
         r.retrieved_at, v.versions
  FROM ranked r JOIN versions v ON r.id = v.id AND r.month = v.month WHERE r.rn = 1),
c AS (SELECT * FROM cur WHERE id IN (10776)),
r AS (
  SELECT indicator, id, month AS valuedate,
         CASE WHEN month IN (DATE '2022-09-01')
              THEN (lag(acceptedvalue) OVER w + lead(acceptedvalue) OVER w) / 2.0
              ELSE acceptedvalue END AS acceptedvalue
  FROM c WINDOW w AS (PARTITION BY id ORDER BY month))
SELECT indicator, id, valuedate, acceptedvalue FROM r WHERE valuedate >= DATE '2017-10-01'
