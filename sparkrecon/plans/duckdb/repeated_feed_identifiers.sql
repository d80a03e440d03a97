-- Landed identifier texts occurring more than once (NULL is one value).
SELECT identifier, count(*)::BIGINT AS occurrences FROM contact_feed GROUP BY identifier HAVING count(*) > 1
