-- One row per household member; a household without members keeps one row with NULL.
SELECT household_id, updated_at, address, unnest(CASE WHEN members IS NULL OR len(members) = 0 THEN [NULL] ELSE members END) AS members, notes
FROM household_records
