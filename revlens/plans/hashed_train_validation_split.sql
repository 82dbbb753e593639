-- Model rows tagged train or validation by a hash of the product id.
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
),
fj AS (
  SELECT r.category, r.asin, p.title, p.price, p.brand,
         coalesce(r.weighted_avg, 0.0) AS weighted_avg, r.num_purchase
  FROM rated r JOIN products p ON p.category = r.category AND p.asin = r.asin
  WHERE starts_with(p.price, '$') AND length(p.brand) > 0
),
fm AS (
  SELECT DISTINCT *, avg(num_purchase) OVER (PARTITION BY category, brand) AS same_brand_purchase
  FROM fj
),
model_rows AS (
  SELECT category, asin, title, brand, price, price_num, weighted_avg, same_brand_purchase,
         CAST(num_purchase AS DOUBLE) AS num_purchase
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_extract(price, '([^$]*)$', 1),
                                   ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
            THEN TRY_CAST(trim(regexp_extract(price, '([^$]*)$', 1)) AS DOUBLE) END AS price_num FROM fm) t
  WHERE price_num IS NOT NULL
)
SELECT category, asin, title, price_num, num_purchase, CASE WHEN substring(md5(asin), 1, 1) < 'c' THEN 'train' ELSE 'validation' END AS side FROM model_rows
