-- Household records with the address struct replaced by its four fields, appended last.
SELECT household_id, updated_at, members, notes,
  address.street AS street, address.city AS city, address.state AS state, address.zipcode AS zipcode
FROM household_records
