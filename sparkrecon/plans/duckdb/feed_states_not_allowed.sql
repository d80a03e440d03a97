-- Landed state codes outside CA, NY, TX, FL (NULL passes).
SELECT column_name, target_count, failed_count,
  CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'state' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN ('CA', 'NY', 'TX', 'FL'))::BIGINT AS failed_count
  FROM contact_feed
) r
