-- series_gap_report: the analysis's result stated over the raw tables.
WITH iv AS (
  SELECT *, CASE WHEN regexp_matches(valuedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(valuedate, 1, 10), '%Y-%m-%d') AS DATE) END AS month
  FROM indicator_values),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY retrieved_at DESC NULLS LAST,
            acceptedvalue DESC NULLS LAST, valuedate DESC NULLS LAST) AS rn
  FROM iv WHERE month IS NOT NULL),
cur AS (SELECT id, month, acceptedvalue, targetmmr FROM ranked WHERE rn = 1),
op AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_openings AS v FROM case_openings),
cl AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month, total_closings AS v FROM case_closings),
de AS (
  SELECT district, year, CAST(coalesce(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(trim(month))), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month))), CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(trim(month) AS INTEGER) END) AS INTEGER) AS month,
         ta_client_req + ta_finance + ta_residence + ta_comp_employ + ta_comp_other + ta_other AS v FROM case_denials),
cells AS (
  SELECT 'case_openings' AS source, district AS series, make_date(year, month, 1) AS m, CASE WHEN count(v) = count(*) THEN max(v) END AS v
  FROM op WHERE month IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'case_closings', district, make_date(year, month, 1), CASE WHEN count(v) = count(*) THEN max(v) END
  FROM cl WHERE month IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'case_denials', district, make_date(year, month, 1), CASE WHEN count(v) = count(*) THEN max(v) END
  FROM de WHERE month IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'indicator_values', CAST(id AS VARCHAR), month, acceptedvalue FROM cur),
spans AS (SELECT source, series, min(m) AS first, max(m) AS last FROM cells WHERE v IS NOT NULL GROUP BY ALL),
calendar AS (SELECT source, series, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans),
missing AS (
  SELECT c.source, c.series, c.m, c.m - to_months(CAST(row_number() OVER (PARTITION BY c.source, c.series ORDER BY c.m) AS INTEGER)) AS island
  FROM calendar c LEFT JOIN cells v ON c.source = v.source AND c.series = v.series AND c.m = v.m AND v.v IS NOT NULL WHERE v.m IS NULL),
gaps AS (SELECT source, series, min(m) AS first_month, max(m) AS last_month, count(*) AS months FROM missing GROUP BY source, series, island)
SELECT g.source, g.series, g.first_month, g.last_month, g.months, b.v AS value_before, a.v AS value_after
FROM gaps g
JOIN cells b ON g.source = b.source AND g.series = b.series AND b.m = g.first_month - INTERVAL 1 MONTH
JOIN cells a ON g.source = a.source AND g.series = a.series AND a.m = g.last_month + INTERVAL 1 MONTH
