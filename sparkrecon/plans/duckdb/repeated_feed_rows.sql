-- Landed rows repeated with identical values in all 20 columns.
SELECT source_file, landed_at, identifier, surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, zipcode_prev, email, phone, birthmonth, count(*)::BIGINT AS occurrences FROM contact_feed GROUP BY ALL HAVING count(*) > 1
