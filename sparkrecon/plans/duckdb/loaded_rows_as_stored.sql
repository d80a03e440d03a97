-- The loaded raw layer exactly as stored.
SELECT * FROM contact_loaded
