-- reason_label_history: the analysis's result stated over the raw tables.
WITH typed AS (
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
pq AS (
  SELECT code, quarter_start_date, max(description) AS description FROM parsed WHERE NOT is_total
  GROUP BY code, quarter_start_date),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN lag(description) OVER w IS DISTINCT FROM description THEN 1 ELSE 0 END AS s
  FROM pq WINDOW w AS (PARTITION BY code ORDER BY quarter_start_date)),
runs AS (
  SELECT *, sum(s) OVER (PARTITION BY code ORDER BY quarter_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged),
g AS (
  SELECT code, run, max(description) AS description, min(quarter_start_date) AS valid_from,
         max(quarter_start_date) AS valid_to FROM runs GROUP BY code, run)
SELECT code, description, valid_from, valid_to,
       valid_to = max(valid_to) OVER (PARTITION BY code) AS current FROM g
