-- indicator_catalog: the analysis's result stated over the raw tables.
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
n AS (
  SELECT id, agency, indicator, description FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC, agency DESC NULLS LAST,
              indicator DESC NULLS LAST, description DESC NULLS LAST) AS rn FROM iv) WHERE rn = 1),
m AS (
  SELECT id, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months
  FROM iv GROUP BY id)
SELECT n.id, n.agency, trim(n.indicator) AS name,
       CASE WHEN regexp_matches(trim(n.indicator), '\(([^()]*)\)$')
            THEN regexp_extract(trim(n.indicator), '\(([^()]*)\)$', 1) END AS unit,
       n.description, m.first_month, m.last_month, m.months
FROM n JOIN m ON n.id = m.id
