-- Raw layer: landed rows with a non-blank identifier, text unchanged, nightly audit stamp.
SELECT identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth,
  '20260701020000' AS batch_date, TIMESTAMP '2026-07-01 02:00:00' AS create_date, TIMESTAMP '2026-07-01 02:00:00' AS update_date, 'etl_nightly' AS create_user, 'etl_nightly' AS update_user
FROM contact_feed
WHERE identifier IS NOT NULL AND trim(identifier, ' ') <> ''
