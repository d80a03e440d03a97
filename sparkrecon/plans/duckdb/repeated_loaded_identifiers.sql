-- Loaded identifiers occurring more than once (NULL is one value).
SELECT IDENTIFIER, count(*)::BIGINT AS occurrences FROM contact_loaded GROUP BY IDENTIFIER HAVING count(*) > 1
