-- Every feed and loaded row (as compared text) whose identifier has a differing row.
WITH s AS (SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth FROM contact_feed),
t AS (SELECT CAST(IDENTIFIER AS VARCHAR) AS identifier, SURNAME AS surname, GIVEN_NAME AS given_name, MIDDLE_INITIAL AS middle_initial, SUFFIX AS suffix, PRIMARY_STREET_NUMBER AS primary_street_number, PRIMARY_STREET_NAME AS primary_street_name, CITY AS city, STATE AS state, CAST(ZIPCODE AS VARCHAR) AS zipcode, PRIMARY_STREET_NUMBER_PREV AS primary_street_number_prev, PRIMARY_STREET_NAME_PREV AS primary_street_name_prev, CITY_PREV AS city_prev, STATE_PREV AS state_prev, CAST(ZIPCODE_PREV AS VARCHAR) AS zipcode_prev, EMAIL AS email, PHONE AS phone, CAST(BIRTHMONTH AS VARCHAR) AS birthmonth FROM contact_loaded),
g AS (
  SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, sum(ns)::BIGINT AS ns, sum(nt)::BIGINT AS nt
  FROM (SELECT *, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT *, 0 AS ns, 1 AS nt FROM t) u
  GROUP BY ALL
),
fk AS (SELECT DISTINCT identifier FROM g WHERE ns <> nt AND identifier IS NOT NULL)
SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, 'source' AS side FROM s WHERE identifier IN (SELECT identifier FROM fk)
UNION ALL
SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, 'target' AS side FROM t WHERE identifier IN (SELECT identifier FROM fk)
