-- Per category and UTC review month: reviews, verified share and mean rating.
SELECT category,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS reviews,
       count(*) FILTER (WHERE verified) / count(*) AS verified_share,
       avg(overall) AS mean_overall
FROM reviews GROUP BY 1, 2
