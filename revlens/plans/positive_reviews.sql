-- Reviews rated four stars or more.
SELECT reviewID, category, asin, overall, reviewText FROM reviews WHERE overall >= 4.0
