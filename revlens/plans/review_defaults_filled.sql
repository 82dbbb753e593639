-- Missing ratings become 0 and missing votes '0'.
SELECT reviewID, category, asin, coalesce(overall, 0.0) AS overall, coalesce(vote, '0') AS vote
FROM reviews
