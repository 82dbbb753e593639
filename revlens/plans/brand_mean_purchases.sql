-- Mean purchase count per brand over the joined feature rows.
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
)
SELECT category, brand, avg(num_purchase) AS mean_purchase, count(*) AS rows
FROM fj GROUP BY category, brand
