-- Loaded surnames that do not start with an ASCII letter (NULL passes).
SELECT column_name, target_count, failed_count,
  CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'SURNAME' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE SURNAME IS NOT NULL AND NOT regexp_matches(SURNAME, '^[A-Za-z]'))::BIGINT AS failed_count
  FROM contact_loaded
) r
