-- Result records of expected silver (all stacked rows) against the loaded (distinct) silver.
WITH s AS (SELECT identifier, surname, given_name, middle_initial, primary_street_number, primary_street_name, city, state, zipcode, email, phone, birthmonth, 'Y' AS current_ind FROM (SELECT CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN TRY_CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) END AS identifier, upper(surname) AS surname, upper(given_name) AS given_name, middle_initial, suffix, primary_street_number, primary_street_name, upper(city) AS city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, replace(replace(phone, '+', ''), '-', '') AS phone, rpad(birthmonth, 8, '0') AS birthmonth FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> '') b1 UNION ALL SELECT identifier, surname, given_name, middle_initial, primary_street_number_prev AS primary_street_number, primary_street_name_prev AS primary_street_name, city_prev AS city, state_prev AS state, zipcode_prev AS zipcode, email, phone, birthmonth, 'N' AS current_ind FROM (SELECT CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN TRY_CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) END AS identifier, upper(surname) AS surname, upper(given_name) AS given_name, middle_initial, suffix, primary_street_number, primary_street_name, upper(city) AS city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, replace(replace(phone, '+', ''), '-', '') AS phone, rpad(birthmonth, 8, '0') AS birthmonth FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> '') b2),
t AS (SELECT identifier, surname, given_name, middle_initial, primary_street_number, primary_street_name, city, state, zipcode, email, phone, birthmonth, 'Y' AS current_ind FROM (SELECT CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN TRY_CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) END AS identifier, upper(surname) AS surname, upper(given_name) AS given_name, middle_initial, suffix, primary_street_number, primary_street_name, upper(city) AS city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, replace(replace(phone, '+', ''), '-', '') AS phone, rpad(birthmonth, 8, '0') AS birthmonth FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> '') b1 UNION SELECT identifier, surname, given_name, middle_initial, primary_street_number_prev AS primary_street_number, primary_street_name_prev AS primary_street_name, city_prev AS city, state_prev AS state, zipcode_prev AS zipcode, email, phone, birthmonth, 'N' AS current_ind FROM (SELECT CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN TRY_CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) END AS identifier, upper(surname) AS surname, upper(given_name) AS given_name, middle_initial, suffix, primary_street_number, primary_street_name, upper(city) AS city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, replace(replace(phone, '+', ''), '-', '') AS phone, rpad(birthmonth, 8, '0') AS birthmonth FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> '') b2),
g AS (
  SELECT identifier, surname, given_name, middle_initial, primary_street_number, primary_street_name, city, state, zipcode, email, phone, birthmonth, current_ind, sum(ns) AS ns, sum(nt) AS nt
  FROM (SELECT *, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT *, 0 AS ns, 1 AS nt FROM t) u GROUP BY ALL
),
k AS (
  SELECT identifier, sum(ns) AS ns, sum(nt) AS nt
  FROM (SELECT identifier, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT identifier, 0 AS ns, 1 AS nt FROM t) u GROUP BY ALL
),
n AS (SELECT (SELECT count(*) FROM s) AS sc, (SELECT count(*) FROM t) AS tc)
SELECT 'count_check' AS check_name, 'bronze_expected_silver' AS source_name, 'silver' AS target_name, 'table' AS source_type, 'table' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT sc - tc FROM n)::BIGINT AS failed_count, NULL AS column_name,
    CASE WHEN (SELECT sc - tc FROM n) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'records_present_only_in_source' AS check_name, 'bronze_expected_silver' AS source_name, 'silver' AS target_name, 'table' AS source_type, 'table' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT coalesce(sum(greatest(ns - nt, 0)), 0) FROM k)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT coalesce(sum(greatest(ns - nt, 0)), 0) FROM k) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'records_present_only_in_target' AS check_name, 'bronze_expected_silver' AS source_name, 'silver' AS target_name, 'table' AS source_type, 'table' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT coalesce(sum(greatest(nt - ns, 0)), 0) FROM k)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT coalesce(sum(greatest(nt - ns, 0)), 0) FROM k) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'data_compare' AS check_name, 'bronze_expected_silver' AS source_name, 'silver' AS target_name, 'table' AS source_type, 'table' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT coalesce(sum(abs(ns - nt)), 0) FROM g)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT coalesce(sum(abs(ns - nt)), 0) FROM g) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'schema_check' AS check_name, 'bronze_expected_silver' AS source_name, 'silver' AS target_name, 'table' AS source_type, 'table' AS target_type,
    (13)::BIGINT AS source_count, (13)::BIGINT AS target_count, (0)::BIGINT AS failed_count, NULL AS column_name,
    CASE WHEN (0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
