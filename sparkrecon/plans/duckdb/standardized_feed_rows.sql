-- Every landed row with the bronze rules applied; landing columns last.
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
  source_file, landed_at
FROM contact_feed
