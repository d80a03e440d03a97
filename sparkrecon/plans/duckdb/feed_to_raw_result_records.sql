-- Result records of the nightly feed-versus-raw reconciliation.
WITH s AS (SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth FROM contact_feed),
t AS (SELECT CAST(IDENTIFIER AS VARCHAR) AS identifier, SURNAME AS surname, GIVEN_NAME AS given_name, MIDDLE_INITIAL AS middle_initial, SUFFIX AS suffix, PRIMARY_STREET_NUMBER AS primary_street_number, PRIMARY_STREET_NAME AS primary_street_name, CITY AS city, STATE AS state, CAST(ZIPCODE AS VARCHAR) AS zipcode, PRIMARY_STREET_NUMBER_PREV AS primary_street_number_prev, PRIMARY_STREET_NAME_PREV AS primary_street_name_prev, CITY_PREV AS city_prev, STATE_PREV AS state_prev, CAST(ZIPCODE_PREV AS VARCHAR) AS zipcode_prev, EMAIL AS email, PHONE AS phone, CAST(BIRTHMONTH AS VARCHAR) AS birthmonth FROM contact_loaded),
g AS (
  SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, sum(ns) AS ns, sum(nt) AS nt
  FROM (SELECT *, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT *, 0 AS ns, 1 AS nt FROM t) u GROUP BY ALL
),
k AS (
  SELECT identifier, sum(ns) AS ns, sum(nt) AS nt
  FROM (SELECT identifier, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT identifier, 0 AS ns, 1 AS nt FROM t) u GROUP BY ALL
),
n AS (SELECT (SELECT count(*) FROM s) AS sc, (SELECT count(*) FROM t) AS tc)
SELECT 'count_check' AS check_name, 'contact_feed' AS source_name, 'contact_loaded' AS target_name, 'parquet' AS source_type, 'parquet' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT sc - tc FROM n)::BIGINT AS failed_count, NULL AS column_name,
    CASE WHEN (SELECT sc - tc FROM n) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'records_present_only_in_source' AS check_name, 'contact_feed' AS source_name, 'contact_loaded' AS target_name, 'parquet' AS source_type, 'parquet' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT coalesce(sum(greatest(ns - nt, 0)), 0) FROM k)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT coalesce(sum(greatest(ns - nt, 0)), 0) FROM k) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'records_present_only_in_target' AS check_name, 'contact_feed' AS source_name, 'contact_loaded' AS target_name, 'parquet' AS source_type, 'parquet' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT coalesce(sum(greatest(nt - ns, 0)), 0) FROM k)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT coalesce(sum(greatest(nt - ns, 0)), 0) FROM k) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'data_compare' AS check_name, 'contact_feed' AS source_name, 'contact_loaded' AS target_name, 'parquet' AS source_type, 'parquet' AS target_type,
    (SELECT sc FROM n)::BIGINT AS source_count, (SELECT tc FROM n)::BIGINT AS target_count, (SELECT coalesce(sum(abs(ns - nt)), 0) FROM g)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT coalesce(sum(abs(ns - nt)), 0) FROM g) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'schema_check' AS check_name, 'contact_feed' AS source_name, 'contact_loaded' AS target_name, 'parquet' AS source_type, 'parquet' AS target_type,
    (18)::BIGINT AS source_count, (18)::BIGINT AS target_count, (SELECT count(*) FROM (
      SELECT lower(column_name) AS n, data_type FROM information_schema.columns
      WHERE table_name = 'contact_feed' AND lower(column_name) NOT IN ('source_file', 'landed_at')) a
    FULL OUTER JOIN (
      SELECT lower(column_name) AS n, data_type FROM information_schema.columns
      WHERE table_name = 'contact_loaded'
        AND lower(column_name) NOT IN ('batch_date', 'create_date', 'update_date', 'create_user', 'update_user')) b
    USING (n) WHERE a.data_type IS DISTINCT FROM b.data_type)::BIGINT AS failed_count, NULL AS column_name,
    CASE WHEN (SELECT count(*) FROM (
      SELECT lower(column_name) AS n, data_type FROM information_schema.columns
      WHERE table_name = 'contact_feed' AND lower(column_name) NOT IN ('source_file', 'landed_at')) a
    FULL OUTER JOIN (
      SELECT lower(column_name) AS n, data_type FROM information_schema.columns
      WHERE table_name = 'contact_loaded'
        AND lower(column_name) NOT IN ('batch_date', 'create_date', 'update_date', 'create_user', 'update_user')) b
    USING (n) WHERE a.data_type IS DISTINCT FROM b.data_type) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'duplicate' AS check_name, NULL AS source_name, 'contact_loaded' AS target_name, NULL AS source_type, 'parquet' AS target_type,
    (NULL)::BIGINT AS source_count, (SELECT count(*) FROM contact_loaded)::BIGINT AS target_count, (SELECT count(*) FROM (SELECT IDENTIFIER FROM contact_loaded GROUP BY 1 HAVING count(*) > 1) d)::BIGINT AS failed_count, 'identifier' AS column_name,
    CASE WHEN (SELECT count(*) FROM (SELECT IDENTIFIER FROM contact_loaded GROUP BY 1 HAVING count(*) > 1) d) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'uniqueness_check' AS check_name, NULL AS source_name, 'contact_loaded' AS target_name, NULL AS source_type, 'parquet' AS target_type,
    (NULL)::BIGINT AS source_count, (SELECT count(*) FROM contact_loaded)::BIGINT AS target_count, (SELECT count(*) FROM (SELECT IDENTIFIER FROM contact_loaded GROUP BY 1 HAVING count(*) > 1) d)::BIGINT AS failed_count, 'IDENTIFIER' AS column_name,
    CASE WHEN (SELECT count(*) FROM (SELECT IDENTIFIER FROM contact_loaded GROUP BY 1 HAVING count(*) > 1) d) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
UNION ALL
SELECT 'uniqueness_check' AS check_name, NULL AS source_name, 'contact_loaded' AS target_name, NULL AS source_type, 'parquet' AS target_type,
    (NULL)::BIGINT AS source_count, (SELECT count(*) FROM contact_loaded)::BIGINT AS target_count, (SELECT count(*) FROM (SELECT EMAIL FROM contact_loaded GROUP BY 1 HAVING count(*) > 1) d)::BIGINT AS failed_count, 'EMAIL' AS column_name,
    CASE WHEN (SELECT count(*) FROM (SELECT EMAIL FROM contact_loaded GROUP BY 1 HAVING count(*) > 1) d) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '20260701020000' AS batch_id
