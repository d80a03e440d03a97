-- Household records exactly as stored.
SELECT * FROM household_records
