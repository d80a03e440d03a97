-- Repeated values of IDENTIFIER and of EMAIL in the loaded layer, each column alone.
SELECT 'IDENTIFIER' AS column_name, CAST(IDENTIFIER AS VARCHAR) AS value, count(*)::BIGINT AS occurrences
FROM contact_loaded GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'EMAIL' AS column_name, EMAIL AS value, count(*)::BIGINT AS occurrences
FROM contact_loaded GROUP BY 2 HAVING count(*) > 1
