-- indicator_target_gap: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY retrieved_at DESC NULLS LAST,
            acceptedvalue DESC NULLS LAST, valuedate DESC NULLS LAST, agency DESC NULLS LAST,
            indicator DESC NULLS LAST, description DESC NULLS LAST, targetmmr DESC NULLS LAST) AS rn
  FROM iv WHERE month IS NOT NULL)
SELECT id, month AS valuedate, indicator, acceptedvalue, targetmmr,
       acceptedvalue - targetmmr AS gap,
       (acceptedvalue - targetmmr) / NULLIF(targetmmr, 0) * 100.0 AS gap_percent
FROM ranked WHERE rn = 1 AND targetmmr IS NOT NULL
