-- approval_rate_yoy: the analysis's result stated over the raw tables.
WITH r AS (
WITH op AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_openings FROM case_openings),
op_m AS (
  SELECT district, year, month, make_date(year, month, 1) AS date,
         CASE WHEN count(total_openings) = count(*) THEN max(total_openings) END AS total_openings, count(*) AS rows
  FROM op WHERE month IS NOT NULL GROUP BY district, year, month),
cl AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_closings FROM case_closings),
cl_m AS (
  SELECT district, year, month, make_date(year, month, 1) AS date,
         CASE WHEN count(total_closings) = count(*) THEN max(total_closings) END AS total_closings, count(*) AS rows
  FROM cl WHERE month IS NOT NULL GROUP BY district, year, month),
de AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, ta_client_req + ta_finance + ta_residence + ta_comp_employ + ta_comp_other + ta_other AS total_denials FROM case_denials),
de_m AS (
  SELECT district, year, month, CASE WHEN count(total_denials) = count(*) THEN max(total_denials) END AS total_denials
  FROM de WHERE month IS NOT NULL GROUP BY district, year, month),
rates AS (
  SELECT o.district, o.year, o.month, o.date, o.total_openings, d.total_denials,
         o.total_openings + d.total_denials AS total_processed,
         o.total_openings / NULLIF(o.total_openings + d.total_denials, 0) AS approval_rate
  FROM op_m o JOIN de_m d ON o.district = d.district AND o.year = d.year AND o.month = d.month)
SELECT district, year, month, date, total_openings, total_denials, total_processed, approval_rate FROM rates
)
SELECT n.district, n.date, n.approval_rate, p.approval_rate AS prior_year_rate,
       n.approval_rate - p.approval_rate AS change
FROM r n LEFT JOIN r p ON n.district = p.district AND n.date = p.date + INTERVAL 12 MONTH
