-- Expected bronze rows, recomputed with rules written independently of the loader:
-- identifier typed from trimmed 1-10 digit text, surname, given name and middle initial
-- upper-cased, city left as landed, phone without '+' and '-', and birth month followed
-- by as many '0' as needed to reach 8 characters (longer text is never cut).
-- Rows without an identifier (NULL or blank) are not part of any layer.
SELECT
  CASE
    WHEN trim(identifier) RLIKE r'^[0-9]+\z'
     AND length(trim(identifier)) <= 10
    THEN try_cast(trim(identifier) AS DECIMAL(10, 0))
  END AS identifier,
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
  concat(birthmonth, repeat('0', greatest(8 - length(birthmonth), 0))) AS birthmonth
FROM {contacts}
WHERE identifier IS NOT NULL
  AND trim(identifier) <> ''
