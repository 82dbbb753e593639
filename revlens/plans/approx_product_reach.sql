-- Distinct reviewers per product over all its reviews.
SELECT category, asin, CAST(count(DISTINCT reviewerID) AS DOUBLE) AS reach_est
FROM reviews GROUP BY category, asin
