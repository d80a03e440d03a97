-- Per compared column: differing cells and identifiers affected, feed against loaded.
WITH cells AS (
WITH s AS (SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth FROM contact_feed),
t AS (SELECT CAST(IDENTIFIER AS VARCHAR) AS identifier, SURNAME AS surname, GIVEN_NAME AS given_name, MIDDLE_INITIAL AS middle_initial, SUFFIX AS suffix, PRIMARY_STREET_NUMBER AS primary_street_number, PRIMARY_STREET_NAME AS primary_street_name, CITY AS city, STATE AS state, CAST(ZIPCODE AS VARCHAR) AS zipcode, PRIMARY_STREET_NUMBER_PREV AS primary_street_number_prev, PRIMARY_STREET_NAME_PREV AS primary_street_name_prev, CITY_PREV AS city_prev, STATE_PREV AS state_prev, CAST(ZIPCODE_PREV AS VARCHAR) AS zipcode_prev, EMAIL AS email, PHONE AS phone, CAST(BIRTHMONTH AS VARCHAR) AS birthmonth FROM contact_loaded),
g AS (
  SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, sum(ns)::BIGINT AS ns, sum(nt)::BIGINT AS nt
  FROM (SELECT *, 1 AS ns, 0 AS nt FROM s UNION ALL SELECT *, 0 AS ns, 1 AS nt FROM t) u
  GROUP BY ALL
),
fk AS (SELECT DISTINCT identifier FROM g WHERE ns <> nt AND identifier IS NOT NULL),
sr AS (SELECT * FROM s WHERE identifier IN (SELECT identifier FROM fk)),
tr AS (SELECT * FROM t WHERE identifier IN (SELECT identifier FROM fk))
SELECT * FROM (
  SELECT s.identifier, 'surname' AS column_name, s.surname AS source_value, t.surname AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.surname IS DISTINCT FROM t.surname
  UNION ALL
  SELECT s.identifier, 'given_name' AS column_name, s.given_name AS source_value, t.given_name AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.given_name IS DISTINCT FROM t.given_name
  UNION ALL
  SELECT s.identifier, 'middle_initial' AS column_name, s.middle_initial AS source_value, t.middle_initial AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.middle_initial IS DISTINCT FROM t.middle_initial
  UNION ALL
  SELECT s.identifier, 'suffix' AS column_name, s.suffix AS source_value, t.suffix AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.suffix IS DISTINCT FROM t.suffix
  UNION ALL
  SELECT s.identifier, 'primary_street_number' AS column_name, s.primary_street_number AS source_value, t.primary_street_number AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.primary_street_number IS DISTINCT FROM t.primary_street_number
  UNION ALL
  SELECT s.identifier, 'primary_street_name' AS column_name, s.primary_street_name AS source_value, t.primary_street_name AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.primary_street_name IS DISTINCT FROM t.primary_street_name
  UNION ALL
  SELECT s.identifier, 'city' AS column_name, s.city AS source_value, t.city AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.city IS DISTINCT FROM t.city
  UNION ALL
  SELECT s.identifier, 'state' AS column_name, s.state AS source_value, t.state AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.state IS DISTINCT FROM t.state
  UNION ALL
  SELECT s.identifier, 'zipcode' AS column_name, s.zipcode AS source_value, t.zipcode AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.zipcode IS DISTINCT FROM t.zipcode
  UNION ALL
  SELECT s.identifier, 'primary_street_number_prev' AS column_name, s.primary_street_number_prev AS source_value, t.primary_street_number_prev AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.primary_street_number_prev IS DISTINCT FROM t.primary_street_number_prev
  UNION ALL
  SELECT s.identifier, 'primary_street_name_prev' AS column_name, s.primary_street_name_prev AS source_value, t.primary_street_name_prev AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.primary_street_name_prev IS DISTINCT FROM t.primary_street_name_prev
  UNION ALL
  SELECT s.identifier, 'city_prev' AS column_name, s.city_prev AS source_value, t.city_prev AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.city_prev IS DISTINCT FROM t.city_prev
  UNION ALL
  SELECT s.identifier, 'state_prev' AS column_name, s.state_prev AS source_value, t.state_prev AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.state_prev IS DISTINCT FROM t.state_prev
  UNION ALL
  SELECT s.identifier, 'zipcode_prev' AS column_name, s.zipcode_prev AS source_value, t.zipcode_prev AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.zipcode_prev IS DISTINCT FROM t.zipcode_prev
  UNION ALL
  SELECT s.identifier, 'email' AS column_name, s.email AS source_value, t.email AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.email IS DISTINCT FROM t.email
  UNION ALL
  SELECT s.identifier, 'phone' AS column_name, s.phone AS source_value, t.phone AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.phone IS DISTINCT FROM t.phone
  UNION ALL
  SELECT s.identifier, 'birthmonth' AS column_name, s.birthmonth AS source_value, t.birthmonth AS target_value FROM sr s JOIN tr t ON s.identifier = t.identifier WHERE s.birthmonth IS DISTINCT FROM t.birthmonth
) x
)
SELECT column_name, count(*)::BIGINT AS differing_cells, count(DISTINCT identifier)::BIGINT AS keys_affected
FROM cells GROUP BY column_name
