-- Column names and types of the feed (without landing columns) and the loaded layer
-- (without audit columns), matched by lower-cased name, types in Spark's short form.
WITH a AS (
  SELECT lower(column_name) AS n, data_type FROM information_schema.columns
  WHERE table_name = 'contact_feed' AND lower(column_name) NOT IN ('source_file', 'landed_at')
), b AS (
  SELECT lower(column_name) AS n, data_type FROM information_schema.columns
  WHERE table_name = 'contact_loaded'
    AND lower(column_name) NOT IN ('batch_date', 'create_date', 'update_date', 'create_user', 'update_user')
), typed AS (
  SELECT coalesce(a.n, b.n) AS column_name,
    CASE a.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(replace(a.data_type, ' ', '')) END AS source_data_type,
    CASE b.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(replace(b.data_type, ' ', '')) END AS target_data_type
  FROM a FULL OUTER JOIN b ON a.n = b.n
)
SELECT column_name, source_data_type, target_data_type,
  CASE WHEN source_data_type IS NOT NULL AND source_data_type = target_data_type THEN 'PASS' ELSE 'FAIL' END AS status
FROM typed
