-- Actual and predicted purchases of the validation products, tagged.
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
),
train AS (SELECT * FROM model_rows WHERE CASE WHEN substring(md5(asin), 1, 1) < 'c' THEN 'train' ELSE 'validation' END = 'train'),
validation AS (SELECT * FROM model_rows WHERE CASE WHEN substring(md5(asin), 1, 1) < 'c' THEN 'train' ELSE 'validation' END = 'validation'),
moments AS (
  SELECT category, count(*) AS n, avg(num_purchase) AS my, var_pop(num_purchase) AS vy,
         avg(price_num) AS m0, avg(weighted_avg) AS m1, avg(same_brand_purchase) AS m2,
         covar_pop(price_num, price_num) AS c00, covar_pop(price_num, weighted_avg) AS c01,
         covar_pop(price_num, same_brand_purchase) AS c02,
         covar_pop(weighted_avg, weighted_avg) AS c11,
         covar_pop(weighted_avg, same_brand_purchase) AS c12,
         covar_pop(same_brand_purchase, same_brand_purchase) AS c22,
         covar_pop(price_num, num_purchase) AS b0, covar_pop(weighted_avg, num_purchase) AS b1,
         covar_pop(same_brand_purchase, num_purchase) AS b2
  FROM train GROUP BY category
  HAVING count(*) >= 4 AND var_pop(num_purchase) > 0 AND var_pop(price_num) > 0
     AND var_pop(weighted_avg) > 0 AND var_pop(same_brand_purchase) > 0
),
system AS (
  SELECT *, c00 * (1 + 0.5 / sqrt(vy)) AS a00, c11 * (1 + 0.5 / sqrt(vy)) AS a11,
         c22 * (1 + 0.5 / sqrt(vy)) AS a22
  FROM moments
),
solved AS (
  SELECT category, n, my, m0, m1, m2,
         (a00 * (a11 * a22 - c12 * c12) - c01 * (c01 * a22 - c12 * c02) + c02 * (c01 * c12 - a11 * c02)) AS det,
         (b0 * (a11 * a22 - c12 * c12) - c01 * (b1 * a22 - c12 * b2) + c02 * (b1 * c12 - a11 * b2)) AS d0,
         (a00 * (b1 * a22 - c12 * b2) - b0 * (c01 * a22 - c12 * c02) + c02 * (c01 * b2 - b1 * c02)) AS d1,
         (a00 * (a11 * b2 - b1 * c12) - c01 * (c01 * b2 - b1 * c02) + b0 * (c01 * c12 - a11 * c02)) AS d2
  FROM system
),
coef AS (
  SELECT category, n AS rows, d0 / det AS w_price, d1 / det AS w_rating, d2 / det AS w_brand,
         my - m0 * d0 / det - m1 * d1 / det - m2 * d2 / det AS intercept
  FROM solved
),
vscored AS (
  SELECT v.category, v.asin, v.num_purchase,
         c.intercept + v.price_num * c.w_price + v.weighted_avg * c.w_rating
           + v.same_brand_purchase * c.w_brand AS prediction
  FROM validation v JOIN coef c ON c.category = v.category
),
quality AS (
  SELECT category,
         1 - sum((num_purchase - prediction) ^ 2) / NULLIF(var_pop(num_purchase) * count(*), 0) AS r2
  FROM vscored GROUP BY category
)
SELECT category, asin, num_purchase, 'actual' AS type FROM vscored
UNION ALL
SELECT category, asin, prediction AS num_purchase, 'prediction' AS type FROM vscored
