-- Titles shared by two or more products, with the spread of their purchases and ratings.
SELECT category, product_name, count(DISTINCT asin) AS products,
       min(num_purchase) AS min_purchases, max(num_purchase) AS max_purchases,
       min(weighted_avg) AS min_rating, max(weighted_avg) AS max_rating
FROM (
WITH rated AS (
  SELECT category, asin,
         sum(overall * w) / NULLIF(sum(w), 0) AS weighted_avg,
         count(*) AS num_purchase
  FROM (
    SELECT category, asin, overall,
           1 + coalesce(len(image), 0)
             + coalesce(CASE WHEN regexp_full_match(vote, ' *[+-]?[0-9]+ *')
                             THEN TRY_CAST(trim(vote) AS INTEGER) END, 0) AS w
    FROM reviews WHERE verified
  ) r
  GROUP BY category, asin
)
SELECT DISTINCT r.category, r.asin, p.title AS product_name, r.weighted_avg, r.num_purchase
FROM rated r JOIN products p ON p.category = r.category AND p.asin = r.asin
) t
GROUP BY category, product_name
HAVING count(DISTINCT asin) >= 2
