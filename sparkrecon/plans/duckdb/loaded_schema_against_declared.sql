-- The loaded layer's columns and types against declared schema contact_loaded_v1,
-- matched by lower-cased name; declared names in Spark's short form as written.
WITH d AS (
  SELECT DISTINCT lower(column_name) AS n,
    CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'long' THEN 'bigint' WHEN 'short' THEN 'smallint'
      WHEN 'byte' THEN 'tinyint' ELSE lower(replace(data_type, ' ', '')) END AS declared_type
  FROM declared_columns WHERE schema_name = 'contact_loaded_v1'
), a AS (
  SELECT lower(column_name) AS n,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(replace(data_type, ' ', '')) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'contact_loaded'
)
SELECT coalesce(d.n, a.n) AS column_name, d.declared_type, a.actual_type,
  CASE WHEN d.declared_type IS NOT NULL AND d.declared_type = a.actual_type THEN 'PASS' ELSE 'FAIL' END AS status
FROM d FULL OUTER JOIN a ON d.n = a.n
