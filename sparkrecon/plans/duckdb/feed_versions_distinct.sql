-- Current- and previous-address row of every landed contact, distinct rows once.
SELECT identifier, surname, given_name, middle_initial, primary_street_number, primary_street_name, city, state, zipcode, email, phone, birthmonth, 'Y' AS current_ind FROM contact_feed
UNION
SELECT identifier, surname, given_name, middle_initial, primary_street_number_prev AS primary_street_number, primary_street_name_prev AS primary_street_name, city_prev AS city, state_prev AS state, zipcode_prev AS zipcode, email, phone, birthmonth, 'N' AS current_ind FROM contact_feed
