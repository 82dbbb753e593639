-- Most-purchased (top 100) and best-rated (top 1000) titles per category,
-- engagement-weighted, products over 100 purchases.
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
  HAVING count(*) > 100
),
titled AS (
  SELECT DISTINCT r.category, r.asin, p.title AS product_name, r.weighted_avg, r.num_purchase
  FROM rated r JOIN products p ON p.category = r.category AND p.asin = r.asin
),
titles AS (
  SELECT category, product_name, max(num_purchase) AS num_purchases,
         max(weighted_avg) AS final_weighted_avg
  FROM titled GROUP BY category, product_name
)
SELECT category, 'most_purchased' AS list, CAST(rank AS INTEGER) AS rank, product_name,
       num_purchases, final_weighted_avg
FROM (
  SELECT *, row_number() OVER (PARTITION BY category
           ORDER BY num_purchases DESC NULLS LAST, product_name ASC NULLS LAST) AS rank
  FROM titles
) t WHERE rank <= 100
UNION ALL
SELECT category, 'best_rated' AS list, CAST(rank AS INTEGER) AS rank, product_name,
       num_purchases, final_weighted_avg
FROM (
  SELECT *, row_number() OVER (PARTITION BY category
           ORDER BY final_weighted_avg DESC NULLS LAST, product_name ASC NULLS LAST) AS rank
  FROM titles
) t WHERE rank <= 1000
