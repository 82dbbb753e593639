-- Per review: votes, images, words and both review weights.
SELECT reviewID, category, asin, votes, images, words,
       CAST(1 + images + votes AS BIGINT) AS engagement_weight,
       words + images + v AS text_weight
FROM (
  SELECT reviewID, category, asin,
         coalesce(CASE WHEN regexp_full_match(vote, ' *[+-]?[0-9]+ *')
                       THEN TRY_CAST(trim(vote) AS INTEGER) END, 0) AS votes,
         CAST(coalesce(len(image), 0) AS INTEGER) AS images,
         CAST(coalesce(len(string_split(reviewText, ' ')), -1) AS INTEGER) AS words,
         CASE WHEN vote IS NULL THEN 0.0
              WHEN regexp_full_match(vote, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
              THEN TRY_CAST(trim(vote) AS DOUBLE) END AS v
  FROM reviews
) r
