-- Loaded birth months outside 190001..202212 (NULL passes).
SELECT column_name, target_count, failed_count,
  CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'BIRTHMONTH' AS column_name, count(*)::BIGINT AS target_count,
    count(*) FILTER (WHERE BIRTHMONTH < 190001 OR BIRTHMONTH > 202212)::BIGINT AS failed_count
  FROM contact_loaded
) r
