-- Landed rows failing the identifier rule (8 digits once trimmed) or the birth-month rule
-- (yyyyMM, month 01-12), one record per failed rule.
SELECT source_file, landed_at, identifier, 'identifier' AS rule, identifier AS value
FROM contact_feed WHERE identifier IS NULL OR NOT regexp_full_match(trim(identifier, ' '), '[0-9]{8}')
UNION ALL
SELECT source_file, landed_at, identifier, 'birthmonth' AS rule, birthmonth AS value
FROM contact_feed WHERE birthmonth IS NULL OR NOT regexp_full_match(birthmonth, '[0-9]{4}(0[1-9]|1[0-2])')
