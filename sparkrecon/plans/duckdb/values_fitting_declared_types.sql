-- Landed values that each declared column type would reject or alter.
WITH ranges (declared_type, low, high) AS (
  VALUES ('integer', -2147483648::HUGEINT, 2147483647::HUGEINT),
    ('long', -9223372036854775808::HUGEINT, 9223372036854775807::HUGEINT),
    ('decimal(10,0)', -9999999999::HUGEINT, 9999999999::HUGEINT)
), cells AS (
  SELECT column_name, value, count(*) AS n,
    CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') THEN try_cast(ltrim(trim(value, ' '), '+') AS HUGEINT) END AS number
  FROM (UNPIVOT (SELECT * EXCLUDE (source_file, landed_at) FROM contact_feed) ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY column_name, value
), counted AS (
  SELECT schema_name, position, d.column_name, declared_type, coalesce(sum(n), 0)::BIGINT AS value_count,
    coalesce(sum(n) FILTER (WHERE low IS NOT NULL AND NOT coalesce(number BETWEEN low AND high, false)), 0)::BIGINT AS rejected_count,
    coalesce(sum(n) FILTER (WHERE number BETWEEN low AND high AND number::VARCHAR <> value), 0)::BIGINT AS altered_count
  FROM (SELECT schema_name, position, lower(column_name) AS column_name, data_type AS declared_type FROM declared_columns) d
  LEFT JOIN ranges USING (declared_type) LEFT JOIN cells c ON c.column_name = d.column_name
  WHERE d.column_name IN (SELECT column_name FROM (DESCRIBE contact_feed)) GROUP BY ALL
)
SELECT *, CASE WHEN rejected_count + altered_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM counted
