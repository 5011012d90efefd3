-- state_cases_incremental: the analysis's result stated over the raw tables.
WITH op AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_openings AS v FROM case_openings),
cl AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_closings AS v FROM case_closings),
de AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month,
         ta_client_req + ta_finance + ta_residence + ta_comp_employ + ta_comp_other + ta_other AS v FROM case_denials),
rows AS (
  SELECT district, year, month, v AS o, v IS NULL AS no, NULL AS c, NULL AS nc, NULL AS d, NULL AS nd FROM op
  UNION ALL SELECT district, year, month, NULL, NULL, v, v IS NULL, NULL, NULL FROM cl
  UNION ALL SELECT district, year, month, NULL, NULL, NULL, NULL, v, v IS NULL FROM de)
SELECT district, year, month, make_date(year, month, 1) AS date,
       CASE WHEN NOT bool_or(no) THEN max(o) END AS total_openings, CASE WHEN NOT bool_or(nc) THEN max(c) END AS total_closings,
       CASE WHEN NOT bool_or(nd) THEN max(d) END AS total_denials
FROM rows WHERE month IS NOT NULL GROUP BY district, year, month
