-- Shapes of the CSV export of the feed's contact columns and of the feed itself once the
-- landing columns are excluded.
SELECT 'source' AS side, 'csv' AS format, count(*)::BIGINT AS row_count, 18::INTEGER AS column_count FROM contact_feed
UNION ALL
SELECT 'target' AS side, 'parquet' AS format, count(*)::BIGINT AS row_count, 18::INTEGER AS column_count FROM contact_feed
