-- applications_vs_denials: the analysis's result stated over the raw tables.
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
typed AS (
  SELECT center, type_of_government_assistance,
         CAST(try_strptime(trim(string_split(date, '-')[1]), '%m/%d/%Y') AS DATE) AS quarter_start_date,
         CAST(try_strptime(trim(string_split(date, '-')[2]), '%m/%d/%Y') AS DATE) AS quarter_end_date,
         string_split(nys_wms_rejection_code, '-')[1] AS code,
         string_split(nys_wms_rejection_code, '-')[2] AS description,
         string_split(nys_wms_rejection_code, '-')[1] = 'Total' AS is_total,
         TRY_CAST(regexp_replace(total, '[*,]', '') AS DOUBLE) AS count,
         contains(total, '*') AS suppressed
  FROM (SELECT DISTINCT date, center, type_of_government_assistance, nys_wms_rejection_code, total
        FROM rejection_report)),
parsed AS (SELECT * FROM typed WHERE quarter_start_date IS NOT NULL),
tot AS (
  SELECT center, type_of_government_assistance, quarter_start_date, max(count) AS total
  FROM parsed WHERE is_total GROUP BY center, type_of_government_assistance, quarter_start_date),
labels AS (
  SELECT code, description FROM (
    SELECT code, description, row_number() OVER (PARTITION BY code
           ORDER BY quarter_start_date DESC, description DESC NULLS LAST) AS rn
    FROM parsed WHERE NOT is_total) WHERE rn = 1),
ctotals AS (
  SELECT type_of_government_assistance, quarter_start_date, count(*) AS centers,
         CASE WHEN count(total) = count(*) THEN sum(total) END AS total
  FROM tot GROUP BY type_of_government_assistance, quarter_start_date),
c AS (SELECT * FROM cur WHERE id IN (10775)),
apps AS (
  SELECT CAST(date_trunc('quarter', month) AS DATE) AS date,
         CASE WHEN count(acceptedvalue) = count(*) THEN sum(acceptedvalue * 1000.0) END AS value
  FROM c GROUP BY 1),
both_series AS (
  SELECT 'Applications' AS series, date, value FROM apps
  WHERE date BETWEEN DATE '2019-07-01' AND DATE '2023-07-01'
  UNION ALL
  SELECT 'Denials' AS series, quarter_start_date AS date, total AS value FROM ctotals
  WHERE type_of_government_assistance = 'Cash Assistance'),
g AS (
  SELECT series, date, value,
         value / NULLIF(lag(value, 4) OVER (PARTITION BY series ORDER BY date), 0) AS yoy,
       value / NULLIF(lag(value, 1) OVER (PARTITION BY series ORDER BY date), 0) AS qoq,
       (value / NULLIF(first_value(value) OVER (PARTITION BY series ORDER BY date), 0) - 1) * 100 AS per_increase
  FROM both_series)
SELECT * FROM g WHERE month(date) IN (1, 4, 7, 10)
