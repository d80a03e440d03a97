-- Rows written to each layer of the nightly load.
WITH b AS (
  SELECT
  CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN TRY_CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) END AS identifier,
  upper(surname) AS surname,
  upper(given_name) AS given_name,
  middle_initial,
  suffix,
  primary_street_number,
  primary_street_name,
  upper(city) AS city,
  state,
  zipcode,
  primary_street_number_prev,
  primary_street_name_prev,
  city_prev,
  state_prev,
  zipcode_prev,
  email,
  replace(replace(phone, '+', ''), '-', '') AS phone,
  rpad(birthmonth, 8, '0') AS birthmonth
  FROM contact_feed
  WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> ''
),
s AS (SELECT identifier, surname, given_name, middle_initial, primary_street_number, primary_street_name, city, state, zipcode, email, phone, birthmonth, 'Y' AS current_ind FROM b UNION SELECT identifier, surname, given_name, middle_initial, primary_street_number_prev AS primary_street_number, primary_street_name_prev AS primary_street_name, city_prev AS city, state_prev AS state, zipcode_prev AS zipcode, email, phone, birthmonth, 'N' AS current_ind FROM b)
SELECT 'raw' AS layer, count(*)::BIGINT AS row_count FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> ''
UNION ALL SELECT 'bronze', count(*)::BIGINT FROM b
UNION ALL SELECT 'silver', count(*)::BIGINT FROM s
