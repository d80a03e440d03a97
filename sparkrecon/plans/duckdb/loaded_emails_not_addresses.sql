-- Loaded e-mail values that do not look like an address (NULL passes).
SELECT column_name, target_count, failed_count,
  CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'EMAIL' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE EMAIL IS NOT NULL AND NOT regexp_matches(EMAIL, '^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}\z'))::BIGINT AS failed_count
  FROM contact_loaded
) r
