-- Per product and month of crawling, its rating and purchases from all that was crawled by the month's end.
WITH r AS (
  SELECT category, asin, reviewID, overall, verified, crawled_at, date_trunc('month', crawled_at)::DATE AS month,
         CASE WHEN regexp_full_match(vote, '[+-]?[0-9]+') THEN coalesce(try_cast(vote AS BIGINT), 0) ELSE 0 END AS votes,
         coalesce(len(image), 0) AS images, row_number() OVER () AS n
  FROM reviews
), months AS (
  SELECT DISTINCT category, asin, month FROM r
), known AS (
  SELECT m.month AS month_end, r.*, row_number() OVER (
    PARTITION BY m.month, r.category, r.asin, coalesce(r.reviewID, 'row ' || r.n)
    ORDER BY crawled_at DESC, votes DESC, images DESC, overall DESC NULLS LAST, verified DESC NULLS LAST) AS place
  FROM months m JOIN r ON r.category = m.category AND r.asin = m.asin AND r.month <= m.month
)
SELECT category, asin, month_end AS month,
       sum(overall * (1 + votes + images)) FILTER (verified) / sum(1 + votes + images) FILTER (verified) AS weighted_avg,
       count(*) FILTER (verified) AS num_purchase
FROM known WHERE place = 1 GROUP BY category, asin, month_end
