-- Landed rows whose identifier is not NULL.
SELECT * FROM contact_feed WHERE identifier IS NOT NULL
