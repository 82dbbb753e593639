-- Pairs of accounts that reviewed three or more products within 30 days of each other.
WITH dated AS (
  SELECT DISTINCT reviewerID, category, asin, floor(unixReviewTime / 86400)::BIGINT AS day
  FROM reviews WHERE reviewerID IS NOT NULL
), reviewed AS (
  SELECT reviewerID, count(DISTINCT (category, asin)) AS products FROM dated GROUP BY reviewerID
), shared AS (
  SELECT a.reviewerID, b.reviewerID AS other_reviewerID, count(DISTINCT (a.category, a.asin)) AS shared_products
  FROM dated a JOIN dated b USING (category, asin)
  WHERE a.reviewerID < b.reviewerID AND abs(a.day - b.day) <= 30
  GROUP BY ALL HAVING count(DISTINCT (a.category, a.asin)) >= 3
)
SELECT s.*, a.products, b.products AS other_products
FROM shared s JOIN reviewed a USING (reviewerID) JOIN reviewed b ON b.reviewerID = other_reviewerID
