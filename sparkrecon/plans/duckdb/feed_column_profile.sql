-- Per landed-feed column: rows, NULLs, missing values, distinct values, text lengths.
SELECT column_name, row_count::BIGINT AS row_count, null_count::BIGINT AS null_count, missing_count::BIGINT AS missing_count,
  distinct_count::BIGINT AS distinct_count, min_length, max_length
FROM (
  SELECT 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count,
    count(*) FILTER (WHERE source_file IS NULL OR upper(trim(source_file, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT source_file) AS distinct_count, min(length(source_file))::INTEGER AS min_length, max(length(source_file))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'landed_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE landed_at IS NULL) AS null_count,
    count(*) FILTER (WHERE landed_at IS NULL) AS missing_count, count(DISTINCT landed_at) AS distinct_count,
    NULL::INTEGER AS min_length, NULL::INTEGER AS max_length FROM contact_feed
  UNION ALL
  SELECT 'identifier' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE identifier IS NULL) AS null_count,
    count(*) FILTER (WHERE identifier IS NULL OR upper(trim(identifier, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT identifier) AS distinct_count, min(length(identifier))::INTEGER AS min_length, max(length(identifier))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'surname' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE surname IS NULL) AS null_count,
    count(*) FILTER (WHERE surname IS NULL OR upper(trim(surname, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT surname) AS distinct_count, min(length(surname))::INTEGER AS min_length, max(length(surname))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'given_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE given_name IS NULL) AS null_count,
    count(*) FILTER (WHERE given_name IS NULL OR upper(trim(given_name, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT given_name) AS distinct_count, min(length(given_name))::INTEGER AS min_length, max(length(given_name))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'middle_initial' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE middle_initial IS NULL) AS null_count,
    count(*) FILTER (WHERE middle_initial IS NULL OR upper(trim(middle_initial, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT middle_initial) AS distinct_count, min(length(middle_initial))::INTEGER AS min_length, max(length(middle_initial))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'suffix' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE suffix IS NULL) AS null_count,
    count(*) FILTER (WHERE suffix IS NULL OR upper(trim(suffix, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT suffix) AS distinct_count, min(length(suffix))::INTEGER AS min_length, max(length(suffix))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'primary_street_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primary_street_number IS NULL) AS null_count,
    count(*) FILTER (WHERE primary_street_number IS NULL OR upper(trim(primary_street_number, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT primary_street_number) AS distinct_count, min(length(primary_street_number))::INTEGER AS min_length, max(length(primary_street_number))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'primary_street_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primary_street_name IS NULL) AS null_count,
    count(*) FILTER (WHERE primary_street_name IS NULL OR upper(trim(primary_street_name, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT primary_street_name) AS distinct_count, min(length(primary_street_name))::INTEGER AS min_length, max(length(primary_street_name))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city IS NULL) AS null_count,
    count(*) FILTER (WHERE city IS NULL OR upper(trim(city, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT city) AS distinct_count, min(length(city))::INTEGER AS min_length, max(length(city))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state IS NULL) AS null_count,
    count(*) FILTER (WHERE state IS NULL OR upper(trim(state, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT state) AS distinct_count, min(length(state))::INTEGER AS min_length, max(length(state))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'zipcode' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE zipcode IS NULL) AS null_count,
    count(*) FILTER (WHERE zipcode IS NULL OR upper(trim(zipcode, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT zipcode) AS distinct_count, min(length(zipcode))::INTEGER AS min_length, max(length(zipcode))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'primary_street_number_prev' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primary_street_number_prev IS NULL) AS null_count,
    count(*) FILTER (WHERE primary_street_number_prev IS NULL OR upper(trim(primary_street_number_prev, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT primary_street_number_prev) AS distinct_count, min(length(primary_street_number_prev))::INTEGER AS min_length, max(length(primary_street_number_prev))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'primary_street_name_prev' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primary_street_name_prev IS NULL) AS null_count,
    count(*) FILTER (WHERE primary_street_name_prev IS NULL OR upper(trim(primary_street_name_prev, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT primary_street_name_prev) AS distinct_count, min(length(primary_street_name_prev))::INTEGER AS min_length, max(length(primary_street_name_prev))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'city_prev' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city_prev IS NULL) AS null_count,
    count(*) FILTER (WHERE city_prev IS NULL OR upper(trim(city_prev, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT city_prev) AS distinct_count, min(length(city_prev))::INTEGER AS min_length, max(length(city_prev))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'state_prev' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state_prev IS NULL) AS null_count,
    count(*) FILTER (WHERE state_prev IS NULL OR upper(trim(state_prev, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT state_prev) AS distinct_count, min(length(state_prev))::INTEGER AS min_length, max(length(state_prev))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'zipcode_prev' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE zipcode_prev IS NULL) AS null_count,
    count(*) FILTER (WHERE zipcode_prev IS NULL OR upper(trim(zipcode_prev, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT zipcode_prev) AS distinct_count, min(length(zipcode_prev))::INTEGER AS min_length, max(length(zipcode_prev))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count,
    count(*) FILTER (WHERE email IS NULL OR upper(trim(email, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT email) AS distinct_count, min(length(email))::INTEGER AS min_length, max(length(email))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'phone' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE phone IS NULL) AS null_count,
    count(*) FILTER (WHERE phone IS NULL OR upper(trim(phone, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT phone) AS distinct_count, min(length(phone))::INTEGER AS min_length, max(length(phone))::INTEGER AS max_length
  FROM contact_feed
  UNION ALL
  SELECT 'birthmonth' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE birthmonth IS NULL) AS null_count,
    count(*) FILTER (WHERE birthmonth IS NULL OR upper(trim(birthmonth, ' ')) IN ('', 'NULL', 'NONE', 'NA')) AS missing_count,
    count(DISTINCT birthmonth) AS distinct_count, min(length(birthmonth))::INTEGER AS min_length, max(length(birthmonth))::INTEGER AS max_length
  FROM contact_feed
) p
