-- Latest landed version of each numeric identifier: greatest landed_at, then source_file,
-- then contact values compared as text with NULL lowest.
WITH k AS (
  SELECT *, TRY_CAST(trim(identifier, ' ') AS BIGINT) AS contact_id
  FROM contact_feed
  WHERE regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC, source_file DESC, identifier DESC NULLS LAST, surname DESC NULLS LAST, given_name DESC NULLS LAST, middle_initial DESC NULLS LAST, suffix DESC NULLS LAST, primary_street_number DESC NULLS LAST, primary_street_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zipcode DESC NULLS LAST, primary_street_number_prev DESC NULLS LAST, primary_street_name_prev DESC NULLS LAST, city_prev DESC NULLS LAST, state_prev DESC NULLS LAST, zipcode_prev DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, birthmonth DESC NULLS LAST) AS rn
  FROM k
)
SELECT contact_id, identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, landed_at FROM r WHERE rn = 1
