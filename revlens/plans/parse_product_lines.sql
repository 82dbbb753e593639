-- Product rows parsed from raw metadata lines; non-object lines give no row.
WITH l AS (
  SELECT line_id, source_file, regexp_replace(line, '^\x{FEFF}', '') AS b
  FROM source_lines WHERE starts_with(source_file, 'meta/')
)
SELECT line_id, split_part(source_file, '/', 2) AS category,
       json_extract_string(b, '$.asin') AS asin, json_extract_string(b, '$.title') AS title, json_extract_string(b, '$.price') AS price, json_extract_string(b, '$.brand') AS brand
FROM l
WHERE CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END
