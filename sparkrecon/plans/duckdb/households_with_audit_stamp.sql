-- Household records with the nightly audit stamp.
SELECT *, '20260701020000' AS batch_date, TIMESTAMP '2026-07-01 02:00:00' AS create_date, TIMESTAMP '2026-07-01 02:00:00' AS update_date, 'etl_nightly' AS create_user, 'etl_nightly' AS update_user FROM household_records
