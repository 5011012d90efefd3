-- denial_subtotals: the analysis's result stated over the raw tables.
WITH long AS (
  SELECT * FROM (SELECT * EXCLUDE (month, report_period, district_code), CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month FROM case_denials)
  UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^(ta|fa|sna)_')))),
cells AS (
  SELECT district, year, month, split_part(col, '_', 1) AS programme, substr(col, strpos(col, '_') + 1) AS category,
         CASE WHEN count(v) = count(*) THEN max(v) END AS v
  FROM long WHERE month IS NOT NULL GROUP BY ALL)
SELECT programme, district, year, category, count(*) AS cells, count(*) - count(v) AS unknown, sum(v) AS denials
FROM cells GROUP BY programme, CUBE (district, year, category)
