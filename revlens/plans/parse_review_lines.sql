-- Review rows parsed from raw review lines; non-object lines give no row.
WITH l AS (
  SELECT line_id, source_file, regexp_replace(line, '^\x{FEFF}', '') AS b
  FROM source_lines WHERE starts_with(source_file, 'reviews/')
)
SELECT line_id, split_part(source_file, '/', 2) AS category,
       CASE WHEN regexp_full_match(json_extract_string(b, '$.overall'), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(json_extract_string(b, '$.overall')) AS DOUBLE) END AS overall,
       CASE json_extract_string(b, '$.verified') WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
       json_extract_string(b, '$.vote') AS vote,
       CASE json_type(b, '$.image')
         WHEN 'ARRAY' THEN TRY_CAST(json_extract(b, '$.image') AS VARCHAR[])
         WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(b, '$.image'))
                                   AND json_type(json_extract_string(b, '$.image')) = 'ARRAY'
                                  THEN TRY_CAST(CAST(json_extract_string(b, '$.image') AS JSON) AS VARCHAR[]) END
       END AS image,
       json_extract_string(b, '$.reviewerID') AS reviewerID, json_extract_string(b, '$.asin') AS asin, json_extract_string(b, '$.reviewerName') AS reviewerName,
       json_extract_string(b, '$.reviewText') AS reviewText, json_extract_string(b, '$.summary') AS summary, json_extract_string(b, '$.reviewTime') AS reviewTime,
       CASE WHEN regexp_full_match(json_extract_string(b, '$.unixReviewTime'), ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(json_extract_string(b, '$.unixReviewTime')) AS BIGINT) END AS unixReviewTime
FROM l
WHERE CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END
