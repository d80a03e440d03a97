-- Bronze layer: raw rows with typed identifier, upper-cased names and city,
-- phone without '+' and '-', birth month padded and cut to 8 characters.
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
  rpad(birthmonth, 8, '0') AS birthmonth,
  '20260701020000' AS batch_date, TIMESTAMP '2026-07-01 02:00:00' AS create_date, TIMESTAMP '2026-07-01 02:00:00' AS update_date, 'etl_nightly' AS create_user, 'etl_nightly' AS update_user
FROM contact_feed
WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> ''
