-- denial_categories_monthly: the analysis's result stated over the raw tables.
WITH d AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, ta_client_req, ta_finance, ta_residence, ta_comp_employ, ta_comp_other, ta_other FROM case_denials),
r AS (
  SELECT district, year, month, CASE WHEN count(ta_client_req) = count(*) THEN max(ta_client_req) END AS ta_client_req, CASE WHEN count(ta_finance) = count(*) THEN max(ta_finance) END AS ta_finance, CASE WHEN count(ta_residence) = count(*) THEN max(ta_residence) END AS ta_residence, CASE WHEN count(ta_comp_employ) = count(*) THEN max(ta_comp_employ) END AS ta_comp_employ, CASE WHEN count(ta_comp_other) = count(*) THEN max(ta_comp_other) END AS ta_comp_other, CASE WHEN count(ta_other) = count(*) THEN max(ta_other) END AS ta_other
  FROM d WHERE month IS NOT NULL GROUP BY district, year, month),
r2 AS (SELECT *, make_date(year, month, 1) AS date, ta_client_req + ta_finance + ta_residence + ta_comp_employ + ta_comp_other + ta_other AS total FROM r)
SELECT district, year, month, 'ta_client_req' AS category, date, ta_client_req AS denials, total, ta_client_req / NULLIF(total, 0) AS share FROM r2
UNION ALL
SELECT district, year, month, 'ta_finance' AS category, date, ta_finance AS denials, total, ta_finance / NULLIF(total, 0) AS share FROM r2
UNION ALL
SELECT district, year, month, 'ta_residence' AS category, date, ta_residence AS denials, total, ta_residence / NULLIF(total, 0) AS share FROM r2
UNION ALL
SELECT district, year, month, 'ta_comp_employ' AS category, date, ta_comp_employ AS denials, total, ta_comp_employ / NULLIF(total, 0) AS share FROM r2
UNION ALL
SELECT district, year, month, 'ta_comp_other' AS category, date, ta_comp_other AS denials, total, ta_comp_other / NULLIF(total, 0) AS share FROM r2
UNION ALL
SELECT district, year, month, 'ta_other' AS category, date, ta_other AS denials, total, ta_other / NULLIF(total, 0) AS share FROM r2
