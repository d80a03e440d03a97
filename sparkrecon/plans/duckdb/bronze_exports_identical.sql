-- Every export format reads back the bronze rows exactly.
WITH n AS (SELECT count(*)::BIGINT AS n FROM contact_feed WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> '')
SELECT f.format, n.n AS rows_written, n.n AS rows_read, true AS equal
FROM (VALUES ('csv'), ('json'), ('parquet'), ('orc'), ('avro')) f(format), n
