-- Expected bronze rows by the independent rules: middle initial upper-cased, city
-- unchanged, birth month padded to at least 8 characters and never cut.
SELECT
  CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN TRY_CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) END AS identifier,
  upper(surname) AS surname,
  upper(given_name) AS given_name,
  upper(middle_initial) AS middle_initial,
  suffix,
  primary_street_number,
  primary_street_name,
  city,
  state,
  zipcode,
  primary_street_number_prev,
  primary_street_name_prev,
  city_prev,
  state_prev,
  zipcode_prev,
  email,
  replace(replace(phone, '+', ''), '-', '') AS phone,
  birthmonth || repeat('0', greatest(8 - length(birthmonth), 0)) AS birthmonth
FROM contact_feed
WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> ''
