-- Text-weighted rating per product over verified reviews: w = words + images + votes.
SELECT category, asin,
       sum(o * w) / NULLIF(sum(w), 0) AS weighted_avg,
       count(reviewerID) AS num_purchase
FROM (
  SELECT category, asin, reviewerID, coalesce(overall, 0.0) AS o,
         coalesce(len(string_split(reviewText, ' ')), -1)
           + coalesce(len(image), 0)
           + CASE WHEN vote IS NULL THEN 0.0
                  WHEN regexp_full_match(vote, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
                  THEN TRY_CAST(trim(vote) AS DOUBLE) END AS w
  FROM reviews
  WHERE verified
) r
GROUP BY category, asin
