-- indicator_revision_report: the analysis's result stated over the raw tables.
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
t AS (
  SELECT id, month, retrieved_at, max(acceptedvalue) AS v FROM iv WHERE month IS NOT NULL
  GROUP BY id, month, retrieved_at),
g AS (
  SELECT id, month, count(*) AS versions, min(retrieved_at) AS first_retrieved, max(retrieved_at) AS last_retrieved
  FROM t GROUP BY id, month HAVING count(*) >= 2)
SELECT g.id, g.month AS valuedate, g.versions, g.first_retrieved, g.last_retrieved,
       f.v AS first_value, l.v AS current_value,
       CAST(floor((epoch_us(g.last_retrieved) - epoch_us(g.first_retrieved)) / 86400000000.0) AS INTEGER) AS days_late
FROM g
JOIN t f ON f.id = g.id AND f.month = g.month AND f.retrieved_at = g.first_retrieved
JOIN t l ON l.id = g.id AND l.month = g.month AND l.retrieved_at = g.last_retrieved
