-- denial_category_shares: the analysis's result stated over the raw tables.
WITH d AS (
  SELECT district, make_date(year, m, 1) AS date, ta_client_req + ta_finance + ta_residence + ta_comp_employ + ta_comp_other + ta_other AS total, ta_client_req, ta_finance, ta_residence, ta_comp_employ, ta_comp_other, ta_other
  FROM (SELECT *, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS m FROM case_denials) WHERE m IS NOT NULL)
SELECT district, date, total, 'ta_client_req' AS reason, ta_client_req / NULLIF(total, 0) AS denials FROM d
UNION ALL
SELECT district, date, total, 'ta_finance' AS reason, ta_finance / NULLIF(total, 0) AS denials FROM d
UNION ALL
SELECT district, date, total, 'ta_residence' AS reason, ta_residence / NULLIF(total, 0) AS denials FROM d
UNION ALL
SELECT district, date, total, 'ta_comp_employ' AS reason, ta_comp_employ / NULLIF(total, 0) AS denials FROM d
UNION ALL
SELECT district, date, total, 'ta_comp_other' AS reason, ta_comp_other / NULLIF(total, 0) AS denials FROM d
UNION ALL
SELECT district, date, total, 'ta_other' AS reason, ta_other / NULLIF(total, 0) AS denials FROM d
