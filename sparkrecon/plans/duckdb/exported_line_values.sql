-- Every line of every exported file as text, without its line ending (LF or CR LF).
SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM (SELECT DISTINCT file_name, line_no, line FROM feed_lines) l
