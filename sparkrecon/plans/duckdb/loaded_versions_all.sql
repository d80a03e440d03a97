-- Current- and previous-address row of every loaded contact, all rows, audit columns kept.
SELECT IDENTIFIER, SURNAME, GIVEN_NAME, MIDDLE_INITIAL, PRIMARY_STREET_NUMBER, PRIMARY_STREET_NAME, CITY, STATE, ZIPCODE, EMAIL, PHONE, BIRTHMONTH, 'Y' AS CURRENT_IND, BATCH_DATE, CREATE_DATE, UPDATE_DATE, CREATE_USER, UPDATE_USER FROM contact_loaded
UNION ALL
SELECT IDENTIFIER, SURNAME, GIVEN_NAME, MIDDLE_INITIAL, PRIMARY_STREET_NUMBER_PREV AS PRIMARY_STREET_NUMBER, PRIMARY_STREET_NAME_PREV AS PRIMARY_STREET_NAME, CITY_PREV AS CITY, STATE_PREV AS STATE, ZIPCODE_PREV AS ZIPCODE, EMAIL, PHONE, BIRTHMONTH, 'N' AS CURRENT_IND, BATCH_DATE, CREATE_DATE, UPDATE_DATE, CREATE_USER, UPDATE_USER FROM contact_loaded
