-- Loaded rows whose surname, given name or city is NULL or a placeholder word.
SELECT column_name, target_count, failed_count,
  CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'SURNAME' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE SURNAME IS NULL OR upper(trim(SURNAME, ' ')) IN ('', 'NULL', 'NONE', 'NA'))::BIGINT AS failed_count
  FROM contact_loaded
  UNION ALL
  SELECT 'GIVEN_NAME' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE GIVEN_NAME IS NULL OR upper(trim(GIVEN_NAME, ' ')) IN ('', 'NULL', 'NONE', 'NA'))::BIGINT AS failed_count
  FROM contact_loaded
  UNION ALL
  SELECT 'CITY' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE CITY IS NULL OR upper(trim(CITY, ' ')) IN ('', 'NULL', 'NONE', 'NA'))::BIGINT AS failed_count
  FROM contact_loaded
) r
