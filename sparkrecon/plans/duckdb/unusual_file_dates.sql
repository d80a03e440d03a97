-- Rows and shares of missing values per file date, against the 28 file dates before.
WITH landed AS (
  SELECT *, try_strptime(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d')::DATE AS file_date
  FROM contact_feed
), cells AS (
  SELECT file_date, measure, value IS NULL OR upper(trim(value, ' ')) IN ('', 'NULL', 'NONE', 'NA') AS missing
  FROM (SELECT * EXCLUDE (source_file, landed_at) FROM landed WHERE file_date IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (file_date))))
), measures AS (
  SELECT file_date, measure, (count(*) FILTER (WHERE missing))::DOUBLE / count(*) AS value FROM cells GROUP BY ALL
  UNION ALL
  SELECT file_date, 'rows', count(*)::DOUBLE FROM landed WHERE file_date IS NOT NULL GROUP BY file_date
), compared AS (
  SELECT *, CASE WHEN count(*) OVER w = 28 THEN min(value) OVER w END AS lowest,
    CASE WHEN count(*) OVER w = 28 THEN max(value) OVER w END AS highest
  FROM measures WINDOW w AS (PARTITION BY measure ORDER BY file_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN lowest IS NULL THEN NULL WHEN value < lowest / 2 OR value > 2 * highest THEN 'FAIL' ELSE 'PASS' END AS status
FROM compared
