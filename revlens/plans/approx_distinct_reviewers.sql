-- Distinct customers with verified reviews per category.
SELECT category, CAST(count(DISTINCT reviewerID) AS DOUBLE) AS reviewers_est
FROM reviews WHERE verified GROUP BY category
