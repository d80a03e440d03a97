-- The landed feed exactly as stored.
SELECT * FROM contact_feed
