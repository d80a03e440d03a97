-- Well-formed exported lines (18 CSV fields, quotes balanced) parsed into contact rows;
-- headers and empty lines skipped, a trailing carriage return removed first.
WITH l AS (
  SELECT file_name, line_no,
    CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM feed_lines
), ok AS (
  SELECT file_name, line_no, regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*"|[^,"]*))', 1) AS t
  FROM l
  WHERE line_no <> 1 AND text <> '' AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){17}')
)
SELECT file_name, line_no,
  CASE WHEN t[1] = '' THEN NULL WHEN starts_with(t[1], '"') THEN replace(substring(t[1], 2, length(t[1]) - 2), '""', '"') ELSE t[1] END AS identifier,
  CASE WHEN t[2] = '' THEN NULL WHEN starts_with(t[2], '"') THEN replace(substring(t[2], 2, length(t[2]) - 2), '""', '"') ELSE t[2] END AS surname,
  CASE WHEN t[3] = '' THEN NULL WHEN starts_with(t[3], '"') THEN replace(substring(t[3], 2, length(t[3]) - 2), '""', '"') ELSE t[3] END AS given_name,
  CASE WHEN t[4] = '' THEN NULL WHEN starts_with(t[4], '"') THEN replace(substring(t[4], 2, length(t[4]) - 2), '""', '"') ELSE t[4] END AS middle_initial,
  CASE WHEN t[5] = '' THEN NULL WHEN starts_with(t[5], '"') THEN replace(substring(t[5], 2, length(t[5]) - 2), '""', '"') ELSE t[5] END AS suffix,
  CASE WHEN t[6] = '' THEN NULL WHEN starts_with(t[6], '"') THEN replace(substring(t[6], 2, length(t[6]) - 2), '""', '"') ELSE t[6] END AS primary_street_number,
  CASE WHEN t[7] = '' THEN NULL WHEN starts_with(t[7], '"') THEN replace(substring(t[7], 2, length(t[7]) - 2), '""', '"') ELSE t[7] END AS primary_street_name,
  CASE WHEN t[8] = '' THEN NULL WHEN starts_with(t[8], '"') THEN replace(substring(t[8], 2, length(t[8]) - 2), '""', '"') ELSE t[8] END AS city,
  CASE WHEN t[9] = '' THEN NULL WHEN starts_with(t[9], '"') THEN replace(substring(t[9], 2, length(t[9]) - 2), '""', '"') ELSE t[9] END AS state,
  CASE WHEN t[10] = '' THEN NULL WHEN starts_with(t[10], '"') THEN replace(substring(t[10], 2, length(t[10]) - 2), '""', '"') ELSE t[10] END AS zipcode,
  CASE WHEN t[11] = '' THEN NULL WHEN starts_with(t[11], '"') THEN replace(substring(t[11], 2, length(t[11]) - 2), '""', '"') ELSE t[11] END AS primary_street_number_prev,
  CASE WHEN t[12] = '' THEN NULL WHEN starts_with(t[12], '"') THEN replace(substring(t[12], 2, length(t[12]) - 2), '""', '"') ELSE t[12] END AS primary_street_name_prev,
  CASE WHEN t[13] = '' THEN NULL WHEN starts_with(t[13], '"') THEN replace(substring(t[13], 2, length(t[13]) - 2), '""', '"') ELSE t[13] END AS city_prev,
  CASE WHEN t[14] = '' THEN NULL WHEN starts_with(t[14], '"') THEN replace(substring(t[14], 2, length(t[14]) - 2), '""', '"') ELSE t[14] END AS state_prev,
  CASE WHEN t[15] = '' THEN NULL WHEN starts_with(t[15], '"') THEN replace(substring(t[15], 2, length(t[15]) - 2), '""', '"') ELSE t[15] END AS zipcode_prev,
  CASE WHEN t[16] = '' THEN NULL WHEN starts_with(t[16], '"') THEN replace(substring(t[16], 2, length(t[16]) - 2), '""', '"') ELSE t[16] END AS email,
  CASE WHEN t[17] = '' THEN NULL WHEN starts_with(t[17], '"') THEN replace(substring(t[17], 2, length(t[17]) - 2), '""', '"') ELSE t[17] END AS phone,
  CASE WHEN t[18] = '' THEN NULL WHEN starts_with(t[18], '"') THEN replace(substring(t[18], 2, length(t[18]) - 2), '""', '"') ELSE t[18] END AS birthmonth
FROM ok
