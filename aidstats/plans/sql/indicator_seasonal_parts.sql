-- indicator_seasonal_parts: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY retrieved_at DESC NULLS LAST,
            acceptedvalue DESC NULLS LAST, valuedate DESC NULLS LAST) AS rn
  FROM iv WHERE month IS NOT NULL),
cur AS (SELECT id, month, acceptedvalue, targetmmr FROM ranked WHERE rn = 1),
near AS (
  SELECT a.id, a.month, sum(b.acceptedvalue * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
  FROM cur a JOIN cur b ON a.id = b.id AND b.month BETWEEN a.month - INTERVAL 6 MONTH AND a.month + INTERVAL 6 MONTH
  GROUP BY a.id, a.month HAVING count(b.acceptedvalue) = 13),
effects AS (
  SELECT id, month(month) AS m, avg(acceptedvalue - trend) AS effect FROM cur JOIN near USING (id, month) GROUP BY ALL),
seasons AS (SELECT id, avg(effect) AS mean FROM effects GROUP BY id HAVING count(*) = 12)
SELECT c.id, c.month AS valuedate, acceptedvalue, trend, effect - mean AS season,
       acceptedvalue - trend - (effect - mean) AS remainder, acceptedvalue - (effect - mean) AS adjusted
FROM cur c LEFT JOIN near n ON c.id = n.id AND c.month = n.month LEFT JOIN seasons s ON c.id = s.id
LEFT JOIN effects e ON s.id = e.id AND month(c.month) = e.m
