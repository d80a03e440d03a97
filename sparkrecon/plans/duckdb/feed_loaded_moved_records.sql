-- Pairs of unmatched feed and loaded rows equal in all columns but the identifier.
WITH s AS (SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth FROM contact_feed),
t AS (SELECT CAST(IDENTIFIER AS VARCHAR) AS identifier, SURNAME AS surname, GIVEN_NAME AS given_name, MIDDLE_INITIAL AS middle_initial, SUFFIX AS suffix, PRIMARY_STREET_NUMBER AS primary_street_number, PRIMARY_STREET_NAME AS primary_street_name, CITY AS city, STATE AS state, CAST(ZIPCODE AS VARCHAR) AS zipcode, PRIMARY_STREET_NUMBER_PREV AS primary_street_number_prev, PRIMARY_STREET_NAME_PREV AS primary_street_name_prev, CITY_PREV AS city_prev, STATE_PREV AS state_prev, CAST(ZIPCODE_PREV AS VARCHAR) AS zipcode_prev, EMAIL AS email, PHONE AS phone, CAST(BIRTHMONTH AS VARCHAR) AS birthmonth FROM contact_loaded),
g AS (
  SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, sum(ns)::BIGINT AS ns, sum(nt)::BIGINT AS nt
  FROM (SELECT *, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT *, 0 AS ns, 1 AS nt FROM t) u
  GROUP BY ALL
),
a AS (SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth FROM g WHERE ns > nt),
b AS (SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth FROM g WHERE nt > ns)
SELECT DISTINCT a.identifier AS source_identifier, b.identifier AS target_identifier
FROM a JOIN b ON a.surname IS NOT DISTINCT FROM b.surname AND a.given_name IS NOT DISTINCT FROM b.given_name AND a.middle_initial IS NOT DISTINCT FROM b.middle_initial AND a.suffix IS NOT DISTINCT FROM b.suffix AND a.primary_street_number IS NOT DISTINCT FROM b.primary_street_number AND a.primary_street_name IS NOT DISTINCT FROM b.primary_street_name AND a.city IS NOT DISTINCT FROM b.city AND a.state IS NOT DISTINCT FROM b.state AND a.zipcode IS NOT DISTINCT FROM b.zipcode AND a.primary_street_number_prev IS NOT DISTINCT FROM b.primary_street_number_prev AND a.primary_street_name_prev IS NOT DISTINCT FROM b.primary_street_name_prev AND a.city_prev IS NOT DISTINCT FROM b.city_prev AND a.state_prev IS NOT DISTINCT FROM b.state_prev AND a.zipcode_prev IS NOT DISTINCT FROM b.zipcode_prev AND a.email IS NOT DISTINCT FROM b.email AND a.phone IS NOT DISTINCT FROM b.phone AND a.birthmonth IS NOT DISTINCT FROM b.birthmonth
WHERE a.identifier IS DISTINCT FROM b.identifier
