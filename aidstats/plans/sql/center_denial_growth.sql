-- center_denial_growth: the analysis's result stated over the raw tables.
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
    FROM parsed WHERE NOT is_total) WHERE rn = 1)
SELECT center, type_of_government_assistance, quarter_start_date, total AS value,
       total / NULLIF(lag(total, 4) OVER (PARTITION BY center, type_of_government_assistance ORDER BY quarter_start_date), 0) AS yoy,
       total / NULLIF(lag(total, 1) OVER (PARTITION BY center, type_of_government_assistance ORDER BY quarter_start_date), 0) AS qoq,
       (total / NULLIF(first_value(total) OVER (PARTITION BY center, type_of_government_assistance ORDER BY quarter_start_date), 0) - 1) * 100 AS per_increase
FROM tot
