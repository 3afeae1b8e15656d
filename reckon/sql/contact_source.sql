-- Reshape the raw contact table (read as the view `src`) into the
-- warehouse contact table's form: numeric identifier and zipcode,
-- upper-cased surname, '+' and '-' removed from phone.
SELECT
  CAST(trim(identifier) AS DECIMAL(10, 0)) AS identifier,
  upper(surname) AS surname,
  given_name,
  middle_initial,
  suffix,
  primary_street_number,
  primary_street_name,
  city,
  state,
  CASE WHEN trim(zipcode) RLIKE '^[0-9]{1,10}\\z'
       THEN CAST(trim(zipcode) AS DECIMAL(10, 0)) END AS zipcode,
  primary_street_number_prev,
  primary_street_name_prev,
  city_prev,
  state_prev,
  zipcode_prev,
  email,
  translate(phone, '+-', '') AS phone,
  birthmonth
FROM src
