-- publication_arrivals: the analysis's result stated over the raw tables.
WITH once AS (SELECT DISTINCT agency, id, valuedate, retrieved_at FROM indicator_values),
days AS (
  SELECT agency, CAST(retrieved_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month FROM once)
SELECT agency, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS published, count(*) - count(month) AS unreadable,
       avg(day - month) AS mean_delay
FROM days GROUP BY ALL
