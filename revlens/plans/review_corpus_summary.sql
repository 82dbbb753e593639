-- Per category: rows, verified rows, distinct products and reviewers, mean rating.
SELECT category, count(*) AS review_rows, count(*) FILTER (WHERE verified) AS verified_rows,
       count(DISTINCT asin) AS products, count(DISTINCT reviewerID) AS reviewers,
       avg(overall) AS mean_overall
FROM reviews GROUP BY category
