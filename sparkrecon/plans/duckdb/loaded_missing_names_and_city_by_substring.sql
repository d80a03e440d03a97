-- The same count with the substring rule.
SELECT column_name, target_count, failed_count,
  CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'SURNAME' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE SURNAME IS NULL OR SURNAME = '' OR contains(SURNAME, 'None') OR contains(upper(SURNAME), 'NULL') OR contains(upper(SURNAME), 'NA'))::BIGINT AS failed_count
  FROM contact_loaded
  UNION ALL
  SELECT 'GIVEN_NAME' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE GIVEN_NAME IS NULL OR GIVEN_NAME = '' OR contains(GIVEN_NAME, 'None') OR contains(upper(GIVEN_NAME), 'NULL') OR contains(upper(GIVEN_NAME), 'NA'))::BIGINT AS failed_count
  FROM contact_loaded
  UNION ALL
  SELECT 'CITY' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE CITY IS NULL OR CITY = '' OR contains(CITY, 'None') OR contains(upper(CITY), 'NULL') OR contains(upper(CITY), 'NA'))::BIGINT AS failed_count
  FROM contact_loaded
) r
