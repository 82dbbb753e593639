-- Per category and data rule: rows breaking the rule, and the category's rows.
WITH r AS (
  SELECT category, count(*) AS rows,
         count(*) FILTER (WHERE overall IS NULL) AS null_rating,
         count(*) FILTER (WHERE overall IS NOT NULL AND overall NOT IN (1, 2, 3, 4, 5)) AS bad_rating,
         count(*) FILTER (WHERE verified IS NULL) AS null_verified,
         count(*) FILTER (WHERE vote IS NOT NULL AND NOT regexp_full_match(vote, ' *[+-]?[0-9]+ *')) AS bad_vote,
         count(*) FILTER (WHERE reviewText IS NULL) AS null_text,
         count(*) FILTER (WHERE regexp_full_match(reviewText, '\s*')) AS blank_text,
         count(*) FILTER (WHERE reviewerID IS NULL) AS null_reviewer,
         count(*) FILTER (WHERE epoch(crawled_at) - unixReviewTime > 7776000) AS late_row
  FROM reviews GROUP BY category
), o AS (
  SELECT v.category, count(*) AS orphan_product
  FROM reviews v
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.category = v.category AND p.asin = v.asin)
  GROUP BY v.category
), d AS (
  SELECT category, sum(n - 1) AS repeated_row FROM (
    SELECT category, count(*) AS n FROM reviews
    GROUP BY reviewID, category, asin, reviewerID, reviewerName, overall, verified, vote, image,
             style, reviewText, summary, reviewTime, unixReviewTime, crawled_at
  ) t GROUP BY category
), w AS (
  SELECT r.*, coalesce(o.orphan_product, 0) AS orphan_product, coalesce(d.repeated_row, 0) AS repeated_row
  FROM r LEFT JOIN o USING (category) LEFT JOIN d USING (category)
)
SELECT category, rule, CAST(violations AS BIGINT) AS violations, rows
FROM w UNPIVOT (violations FOR rule IN (null_rating, bad_rating, null_verified, bad_vote, null_text,
                                       blank_text, null_reviewer, orphan_product, repeated_row, late_row))
