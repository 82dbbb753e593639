-- Per product, the ten others that most of its buyers bought too.
WITH bought AS (
  SELECT DISTINCT reviewerID, category, asin FROM reviews WHERE verified AND reviewerID IS NOT NULL
), buyers AS (
  SELECT category, asin, count(*) AS n FROM bought GROUP BY ALL
), pairs AS (
  SELECT a.category, a.asin, b.category AS also_category, b.asin AS also_asin, count(*) AS customers
  FROM bought a JOIN bought b USING (reviewerID)
  WHERE (a.category, a.asin) <> (b.category, b.asin)
  GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
  SELECT p.*, n AS also_buyers, row_number() OVER (
    PARTITION BY p.category, p.asin ORDER BY customers DESC, n, also_category, also_asin) AS rank
  FROM pairs p JOIN buyers b ON b.category = also_category AND b.asin = also_asin
)
SELECT category, asin, rank::INT AS rank, also_category, also_asin, customers, also_buyers
FROM ranked WHERE rank <= 10
