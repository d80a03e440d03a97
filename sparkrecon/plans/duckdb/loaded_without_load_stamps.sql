-- The loaded layer without BATCH_DATE, CREATE_DATE and UPDATE_DATE.
SELECT * EXCLUDE (BATCH_DATE, CREATE_DATE, UPDATE_DATE) FROM contact_loaded
