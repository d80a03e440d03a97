-- Well-formed partner lines, each field under the header name it belongs to.
WITH header AS (
  SELECT file_name, list_transform(string_split(replace(replace(line, chr(65279), ''), chr(13), ''), ','),
    lambda n: lower(trim(n, ' '))) AS names
  FROM partner_lines WHERE line_no = 1
), body AS (
  SELECT file_name, line_no, ',' || rtrim(line, chr(13)) AS text FROM partner_lines WHERE line_no <> 1
), split AS (
  SELECT *, regexp_extract_all(text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw FROM body JOIN header USING (file_name)
  WHERE text <> ','
), f AS (
  SELECT file_name, line_no, names, list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL
    WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
  FROM split WHERE len(raw) = len(names) AND ',' || array_to_string(raw, ',') = text
)
SELECT file_name, line_no,
  v[list_position(names, 'identifier')] AS identifier,
  v[list_position(names, 'surname')] AS surname,
  v[list_position(names, 'given_name')] AS given_name,
  v[list_position(names, 'middle_initial')] AS middle_initial,
  v[list_position(names, 'suffix')] AS suffix,
  v[list_position(names, 'primary_street_number')] AS primary_street_number,
  v[list_position(names, 'primary_street_name')] AS primary_street_name,
  v[list_position(names, 'city')] AS city,
  v[list_position(names, 'state')] AS state,
  v[list_position(names, 'zipcode')] AS zipcode,
  v[list_position(names, 'primary_street_number_prev')] AS primary_street_number_prev,
  v[list_position(names, 'primary_street_name_prev')] AS primary_street_name_prev,
  v[list_position(names, 'city_prev')] AS city_prev,
  v[list_position(names, 'state_prev')] AS state_prev,
  v[list_position(names, 'zipcode_prev')] AS zipcode_prev,
  v[list_position(names, 'email')] AS email,
  v[list_position(names, 'phone')] AS phone,
  v[list_position(names, 'birthmonth')] AS birthmonth
FROM f
