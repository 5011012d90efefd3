-- suspect_indicator_months: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY retrieved_at DESC NULLS LAST,
            acceptedvalue DESC NULLS LAST, valuedate DESC NULLS LAST) AS rn
  FROM iv WHERE month IS NOT NULL),
cur AS (SELECT id, month, acceptedvalue, targetmmr FROM ranked WHERE rn = 1),
known AS (SELECT id, month, acceptedvalue AS v FROM cur WHERE acceptedvalue IS NOT NULL),
judged AS (
  SELECT k.id, k.month, k.v, (b.v + a.v) / 2 AS expected,
         CASE WHEN abs(k.v - (b.v + a.v) / 2) < abs(k.v) * 1e-9 THEN 0.0 ELSE k.v - (b.v + a.v) / 2 END AS deviation
  FROM known k JOIN known b ON k.id = b.id AND b.month = k.month - INTERVAL 1 MONTH
  JOIN known a ON k.id = a.id AND a.month = k.month + INTERVAL 1 MONTH),
spreads AS (SELECT id, median(abs(deviation)) AS spread FROM judged GROUP BY id)
SELECT j.id, j.month AS valuedate, v AS acceptedvalue, expected, deviation, spread
FROM judged j JOIN spreads s ON j.id = s.id
WHERE abs(deviation) > 8 * spread AND NOT EXISTS (
  SELECT 1 FROM judged o WHERE o.id = j.id AND abs(datediff('month', o.month, j.month)) = 1 AND abs(o.deviation) > abs(j.deviation))
