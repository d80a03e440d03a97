-- The repaired loaded layer: landed rows with an identifier, typed like the warehouse table.
-- Of equal rows, as many as the warehouse holds keep its batch dates, least first.
WITH expected AS (SELECT
  CASE WHEN regexp_full_match(trim(identifier, ' '), '[0-9]{1,10}') THEN CAST(trim(identifier, ' ') AS DECIMAL(10,0)) END AS IDENTIFIER,
  surname AS SURNAME,
  given_name AS GIVEN_NAME,
  middle_initial AS MIDDLE_INITIAL,
  suffix AS SUFFIX,
  primary_street_number AS PRIMARY_STREET_NUMBER,
  primary_street_name AS PRIMARY_STREET_NAME,
  city AS CITY,
  state AS STATE,
  CASE WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]{5}') THEN CAST(trim(zipcode, ' ') AS INTEGER) END AS ZIPCODE,
  primary_street_number_prev AS PRIMARY_STREET_NUMBER_PREV,
  primary_street_name_prev AS PRIMARY_STREET_NAME_PREV,
  city_prev AS CITY_PREV,
  state_prev AS STATE_PREV,
  CASE WHEN regexp_full_match(trim(zipcode_prev, ' '), '[0-9]{5}') THEN CAST(trim(zipcode_prev, ' ') AS INTEGER) END AS ZIPCODE_PREV,
  email AS EMAIL,
  phone AS PHONE,
  CASE WHEN regexp_full_match(trim(birthmonth, ' '), '[0-9]{6}') THEN CAST(trim(birthmonth, ' ') AS INTEGER) END AS BIRTHMONTH
FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> ''),
wanted AS (SELECT *, row_number() OVER (PARTITION BY IDENTIFIER, SURNAME, GIVEN_NAME, MIDDLE_INITIAL, SUFFIX, PRIMARY_STREET_NUMBER, PRIMARY_STREET_NAME, CITY, STATE, ZIPCODE, PRIMARY_STREET_NUMBER_PREV, PRIMARY_STREET_NAME_PREV, CITY_PREV, STATE_PREV, ZIPCODE_PREV, EMAIL, PHONE, BIRTHMONTH) AS copy FROM expected),
have AS (SELECT IDENTIFIER, SURNAME, GIVEN_NAME, MIDDLE_INITIAL, SUFFIX, PRIMARY_STREET_NUMBER, PRIMARY_STREET_NAME, CITY, STATE, ZIPCODE, PRIMARY_STREET_NUMBER_PREV, PRIMARY_STREET_NAME_PREV, CITY_PREV, STATE_PREV, ZIPCODE_PREV, EMAIL, PHONE, BIRTHMONTH, BATCH_DATE, row_number() OVER (PARTITION BY IDENTIFIER, SURNAME, GIVEN_NAME, MIDDLE_INITIAL, SUFFIX, PRIMARY_STREET_NUMBER, PRIMARY_STREET_NAME, CITY, STATE, ZIPCODE, PRIMARY_STREET_NUMBER_PREV, PRIMARY_STREET_NAME_PREV, CITY_PREV, STATE_PREV, ZIPCODE_PREV, EMAIL, PHONE, BIRTHMONTH ORDER BY BATCH_DATE) AS copy FROM contact_loaded)
SELECT w.IDENTIFIER, w.SURNAME, w.GIVEN_NAME, w.MIDDLE_INITIAL, w.SUFFIX, w.PRIMARY_STREET_NUMBER, w.PRIMARY_STREET_NAME, w.CITY, w.STATE, w.ZIPCODE, w.PRIMARY_STREET_NUMBER_PREV, w.PRIMARY_STREET_NAME_PREV, w.CITY_PREV, w.STATE_PREV, w.ZIPCODE_PREV, w.EMAIL, w.PHONE, w.BIRTHMONTH, coalesce(h.BATCH_DATE, '20260701020000') AS BATCH_DATE
FROM wanted w LEFT JOIN have h ON w.copy = h.copy
  AND w.IDENTIFIER IS NOT DISTINCT FROM h.IDENTIFIER
  AND w.SURNAME IS NOT DISTINCT FROM h.SURNAME
  AND w.GIVEN_NAME IS NOT DISTINCT FROM h.GIVEN_NAME
  AND w.MIDDLE_INITIAL IS NOT DISTINCT FROM h.MIDDLE_INITIAL
  AND w.SUFFIX IS NOT DISTINCT FROM h.SUFFIX
  AND w.PRIMARY_STREET_NUMBER IS NOT DISTINCT FROM h.PRIMARY_STREET_NUMBER
  AND w.PRIMARY_STREET_NAME IS NOT DISTINCT FROM h.PRIMARY_STREET_NAME
  AND w.CITY IS NOT DISTINCT FROM h.CITY
  AND w.STATE IS NOT DISTINCT FROM h.STATE
  AND w.ZIPCODE IS NOT DISTINCT FROM h.ZIPCODE
  AND w.PRIMARY_STREET_NUMBER_PREV IS NOT DISTINCT FROM h.PRIMARY_STREET_NUMBER_PREV
  AND w.PRIMARY_STREET_NAME_PREV IS NOT DISTINCT FROM h.PRIMARY_STREET_NAME_PREV
  AND w.CITY_PREV IS NOT DISTINCT FROM h.CITY_PREV
  AND w.STATE_PREV IS NOT DISTINCT FROM h.STATE_PREV
  AND w.ZIPCODE_PREV IS NOT DISTINCT FROM h.ZIPCODE_PREV
  AND w.EMAIL IS NOT DISTINCT FROM h.EMAIL
  AND w.PHONE IS NOT DISTINCT FROM h.PHONE
  AND w.BIRTHMONTH IS NOT DISTINCT FROM h.BIRTHMONTH
