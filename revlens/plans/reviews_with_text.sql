-- Reviews that carry a text, even an empty one.
SELECT reviewID, category, asin, overall, reviewText FROM reviews WHERE reviewText IS NOT NULL
