-- Per landed file: rows and rows failing the identifier and birth-month rules.
SELECT source_file, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE identifier IS NULL OR NOT regexp_full_match(trim(identifier, ' '), '[0-9]{8}'))::BIGINT AS identifier_failures,
  count(*) FILTER (WHERE birthmonth IS NULL OR NOT regexp_full_match(birthmonth, '[0-9]{4}(0[1-9]|1[0-2])'))::BIGINT AS birthmonth_failures
FROM contact_feed GROUP BY source_file
