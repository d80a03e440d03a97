-- Per landed file: its date, rows, rows landed after that date, first and last landing.
WITH f AS (
  SELECT *, try_strptime(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d')::DATE AS file_date
  FROM contact_feed
)
SELECT source_file, any_value(file_date) AS file_date, count(*)::BIGINT AS rows,
  CASE WHEN any_value(file_date) IS NULL THEN NULL
       ELSE count(*) FILTER (WHERE landed_at::DATE > file_date) END::BIGINT AS late_rows,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM f GROUP BY source_file
