-- reason_concentration: the analysis's result stated over the raw tables.
WITH typed AS (
  SELECT center, type_of_government_assistance,
         CAST(try_strptime(trim(string_split(date, '-')[1]), '%m/%d/%Y') AS DATE) AS quarter_start_date,
         string_split(nys_wms_rejection_code, '-')[1] AS code,
         TRY_CAST(regexp_replace(total, '[*,]', '') AS DOUBLE) AS count
  FROM (SELECT DISTINCT date, center, type_of_government_assistance, nys_wms_rejection_code, total
        FROM rejection_report)),
per_code AS (
  SELECT center, type_of_government_assistance, quarter_start_date, code,
         sum(coalesce(count, 0)) AS count
  FROM typed WHERE quarter_start_date IS NOT NULL AND code <> 'Total'
  GROUP BY center, type_of_government_assistance, quarter_start_date, code),
q AS (
  SELECT center, type_of_government_assistance, quarter_start_date,
         count(*) FILTER (WHERE count > 0) AS reasons, sum(count) AS detail_total,
         sum(count * count) / NULLIF(sum(count) * sum(count), 0) AS hhi,
         max(count) / NULLIF(sum(count), 0) AS top_share
  FROM per_code GROUP BY center, type_of_government_assistance, quarter_start_date)
SELECT center, type_of_government_assistance, quarter_start_date, reasons, detail_total, hhi,
       1.0 / NULLIF(hhi, 0) AS effective_reasons, top_share
FROM q
