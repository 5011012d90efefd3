-- state_duplicate_months: the analysis's result stated over the raw tables.
WITH m AS (
  SELECT 'case_openings' AS source, district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_openings AS v FROM case_openings
  UNION ALL
  SELECT 'case_closings' AS source, district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_closings AS v FROM case_closings
  UNION ALL
  SELECT 'case_denials' AS source, district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, ta_client_req + ta_finance + ta_residence + ta_comp_employ + ta_comp_other + ta_other AS v FROM case_denials)
SELECT source, district, year, month, count(*) AS rows, count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, count(v) < count(*) AS has_null
FROM m WHERE month IS NOT NULL GROUP BY source, district, year, month HAVING count(*) >= 2
