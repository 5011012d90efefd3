-- citywide_reason_matrix: the analysis's result stated over the raw tables.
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
cdet AS (
  SELECT type_of_government_assistance, quarter_start_date, code, sum(coalesce(count, 0)) AS count
  FROM parsed WHERE NOT is_total GROUP BY type_of_government_assistance, quarter_start_date, code),
ctot AS (
  SELECT type_of_government_assistance, quarter_start_date,
         CASE WHEN count(count) = count(*) THEN sum(count) END AS total
  FROM parsed WHERE is_total GROUP BY type_of_government_assistance, quarter_start_date),
cshares AS (
  SELECT d.*, t.total, d.count / NULLIF(t.total, 0) AS proportion_rejections
  FROM cdet d LEFT JOIN ctot t ON d.type_of_government_assistance = t.type_of_government_assistance
   AND d.quarter_start_date = t.quarter_start_date),
cpanel AS (
  SELECT type_of_government_assistance, quarter_start_date, code, count, total, proportion_rejections,
         count - lag(count) OVER w AS change_denials,
         (count - lag(count) OVER w) / NULLIF(lag(count) OVER w, 0) AS per_change_denials,
         proportion_rejections - lag(proportion_rejections) OVER w AS pp_change_denials
  FROM cshares
  WINDOW w AS (PARTITION BY type_of_government_assistance, code ORDER BY quarter_start_date, count NULLS FIRST)),
crk AS (
  SELECT type_of_government_assistance, code, sum(count) AS total FROM cpanel
  WHERE quarter_start_date >= DATE '2023-07-01' GROUP BY type_of_government_assistance, code),
cranking AS (
  SELECT crk.type_of_government_assistance, crk.code, crk.total, l.description,
         CAST(row_number() OVER (PARTITION BY crk.type_of_government_assistance
                                 ORDER BY crk.total DESC NULLS LAST, crk.code) AS INTEGER) AS rank
  FROM crk LEFT JOIN labels l ON crk.code = l.code),
rows AS (
  SELECT p.type_of_government_assistance, p.quarter_start_date, p.code, p.proportion_rejections, p.count,
         l.description,
         EXISTS (SELECT 1 FROM cranking r WHERE r.rank <= 8
                 AND r.type_of_government_assistance = p.type_of_government_assistance
                 AND r.code = p.code) AS is_top
  FROM cpanel p LEFT JOIN labels l ON p.code = l.code
  WHERE p.quarter_start_date >= DATE '2019-07-01'),
labelled AS (
  SELECT *, CASE WHEN description = 'Case Closed/Rejected For Emergency Assistance' THEN code || ' - Ineligible for Emergency Assistance'
            WHEN description = 'Failure to Keep/Complete Interview: No Schedule Appointment' THEN code || ' - Failure to Complete Interview'
            WHEN description = 'Excess Unearned Income Ineligible Budget Required' THEN code || ' - Excess Unearned Income'
            WHEN description = 'Excess Earned income' THEN code || ' - Excess Earned Income'
            WHEN code = 'M66' THEN 'M66 - Receiving Assistance on Another Case'
            WHEN code = 'M67' THEN 'M67 - Part of Another Pending Application'
            WHEN is_top THEN code || ' - ' || coalesce(description, 'NA')
            ELSE 'All Other Reasons' END AS label
  FROM rows WHERE proportion_rejections <> 0)
SELECT type_of_government_assistance, quarter_start_date, label,
       max(proportion_rejections) * 100 AS percent, max(count) AS count
FROM labelled WHERE quarter_start_date >= DATE '2019-10-01'
GROUP BY type_of_government_assistance, quarter_start_date, label
