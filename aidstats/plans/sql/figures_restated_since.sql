-- figures_restated_since: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
sides AS (SELECT 'then' AS side, * FROM iv WHERE retrieved_at < TIMESTAMPTZ '2024-01-30 00:00:00+00' UNION ALL SELECT 'now', * FROM iv),
cur AS (
  SELECT side, id, month, acceptedvalue AS v FROM sides WHERE month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY side, id, month ORDER BY retrieved_at DESC, acceptedvalue DESC NULLS LAST) = 1),
figures AS (
  SELECT side, id, 'month' AS figure, month AS period, 1 AS n, v FROM cur
  UNION ALL SELECT side, id, 'quarter', CAST(date_trunc('quarter', month) AS DATE), count(*), CASE WHEN count(v) = count(*) THEN sum(v) END
  FROM cur GROUP BY ALL
  UNION ALL SELECT side, id, 'year', make_date(CAST(year(month) - CASE WHEN month(month) > 10 THEN 0 ELSE 1 END AS INTEGER), 11, 1),
                   count(*), CASE WHEN count(v) = count(*) THEN avg(v) END FROM cur GROUP BY ALL)
SELECT t.id, t.figure, t.period, t.v AS value_then, n.v AS value_now,
       CASE WHEN t.v IS NULL AND n.v IS NOT NULL THEN 'filled' WHEN n.v IS NULL AND t.v IS NOT NULL THEN 'withdrawn'
            WHEN abs(t.v - n.v) > 1e-6 * greatest(abs(t.v), abs(n.v)) THEN 'restated' END AS change
FROM figures t JOIN figures n ON t.id = n.id AND t.figure = n.figure AND t.period = n.period AND t.n = n.n
WHERE t.side = 'then' AND n.side = 'now' AND change IS NOT NULL
