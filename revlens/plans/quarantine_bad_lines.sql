-- Raw lines that cannot become a usable row, with the first failing reason.
WITH l AS (
  SELECT line_id, source_file, line, regexp_replace(line, '^\x{FEFF}', '') AS b FROM source_lines
), c AS (
  SELECT *, (CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END) AS is_object FROM l
), f AS (
  SELECT *, CASE WHEN is_object THEN json_extract_string(b, '$.asin') END AS asin_text,
         CASE WHEN is_object THEN json_extract_string(b, '$.overall') END AS overall_text
  FROM c
), n AS (
  SELECT *, CASE WHEN regexp_full_match(overall_text, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 THEN TRY_CAST(trim(overall_text) AS DOUBLE) END AS rating
  FROM f
)
SELECT line_id, source_file, reason, line FROM (
  SELECT line_id, source_file, line,
         CASE WHEN regexp_full_match(b, '\s*') THEN 'empty'
              WHEN NOT is_object THEN 'not_json'
              WHEN asin_text IS NULL OR trim(asin_text) = '' THEN 'missing_asin'
              WHEN starts_with(source_file, 'reviews/')
                   AND (rating IS NULL OR rating < 1 OR rating > 5) THEN 'bad_rating'
         END AS reason
  FROM n
) t WHERE reason IS NOT NULL
