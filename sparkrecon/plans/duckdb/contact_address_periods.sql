-- Periods at one address per contact, from the latest row of each file date.
WITH f AS (
  SELECT trim(identifier, ' ')::BIGINT AS contact_id, landed_at,
    try_strptime(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d')::DATE AS day,
    primary_street_number, primary_street_name, city, state, zipcode,
    primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev
  FROM contact_feed WHERE regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}')
), days AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY contact_id, day ORDER BY landed_at DESC,
    primary_street_number DESC NULLS LAST, primary_street_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zipcode DESC NULLS LAST, primary_street_number_prev DESC NULLS LAST, primary_street_name_prev DESC NULLS LAST, city_prev DESC NULLS LAST, state_prev DESC NULLS LAST, zipcode_prev DESC NULLS LAST) = 1
), steps AS (
  SELECT *, row_number() OVER w AS n,
    lag(primary_street_number) OVER w AS primary_street_number_last, lag(primary_street_name) OVER w AS primary_street_name_last, lag(city) OVER w AS city_last, lag(state) OVER w AS state_last, lag(zipcode) OVER w AS zipcode_last
  FROM days WINDOW w AS (PARTITION BY contact_id ORDER BY day NULLS FIRST)
), moves AS (
  SELECT * FROM steps WHERE n = 1 OR primary_street_number IS DISTINCT FROM primary_street_number_last OR primary_street_name IS DISTINCT FROM primary_street_name_last OR city IS DISTINCT FROM city_last OR state IS DISTINCT FROM state_last OR zipcode IS DISTINCT FROM zipcode_last
)
SELECT contact_id, day AS valid_from, lead(day) OVER w AS valid_to, primary_street_number, primary_street_name, city, state, zipcode,
  CASE WHEN lead(n) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_ind,
  CASE WHEN n > 1 THEN primary_street_number_prev IS NOT DISTINCT FROM primary_street_number_last AND primary_street_name_prev IS NOT DISTINCT FROM primary_street_name_last AND city_prev IS NOT DISTINCT FROM city_last AND state_prev IS NOT DISTINCT FROM state_last AND zipcode_prev IS NOT DISTINCT FROM zipcode_last END AS previous_confirmed
FROM moves WINDOW w AS (PARTITION BY contact_id ORDER BY n)
