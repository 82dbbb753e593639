-- Reviews marked as verified purchases (crawl time as a UTC timestamp).
SELECT reviewID, category, asin, reviewerID, overall, verified, vote, image, reviewText,
       unixReviewTime, timezone('UTC', crawled_at) AS crawled_at
FROM reviews WHERE verified
