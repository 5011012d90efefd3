-- denial_reason_panel: the analysis's result stated over the raw tables.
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
det AS (
  SELECT center, type_of_government_assistance, quarter_start_date, code, description,
         coalesce(count, 0) AS count
  FROM parsed WHERE NOT is_total),
shares AS (
  SELECT d.*, t.total, d.count / NULLIF(t.total, 0) AS proportion_rejections
  FROM det d LEFT JOIN tot t ON d.center = t.center
   AND d.type_of_government_assistance = t.type_of_government_assistance
   AND d.quarter_start_date = t.quarter_start_date),
panel AS (
  SELECT center, type_of_government_assistance, quarter_start_date, code, description, count,
         total, proportion_rejections,
         count - lag(count) OVER w AS change_denials,
         (count - lag(count) OVER w) / NULLIF(lag(count) OVER w, 0) AS per_change_denials,
         proportion_rejections - lag(proportion_rejections) OVER w AS pp_change_denials
  FROM shares
  WINDOW w AS (PARTITION BY center, type_of_government_assistance, code
               ORDER BY quarter_start_date, description NULLS FIRST, count NULLS FIRST))
SELECT * FROM panel
