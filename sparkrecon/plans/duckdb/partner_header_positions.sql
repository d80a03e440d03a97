-- Declared and actual position of every column name of each partner file.
WITH header AS (
  SELECT file_name, string_split(replace(replace(line, chr(65279), ''), chr(13), ''), ',') AS names
  FROM partner_lines WHERE line_no = 1
), listed AS (
  SELECT file_name, lower(trim(unnest(names), ' ')) AS column_name, generate_subscripts(names, 1) AS place FROM header
), actual AS (
  SELECT file_name, column_name, min(place)::INT AS actual_position FROM listed GROUP BY ALL
), declared AS (
  SELECT file_name, lower(column_name) AS column_name, position AS declared_position,
    CASE data_type WHEN 'integer' THEN 'int' ELSE data_type END AS declared_type
  FROM header, declared_columns WHERE schema_name = 'contact_text_v1'
)
SELECT file_name, column_name, declared_position, actual_position, declared_type,
  CASE WHEN declared_position = actual_position THEN 'PASS' ELSE 'FAIL' END AS status
FROM declared FULL JOIN actual USING (file_name, column_name)
