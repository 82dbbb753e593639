-- Products holding at least 0.95% of all verified review rows.
SELECT category, asin, n / sum(n) OVER () AS share_est FROM (
  SELECT category, asin, count(*) AS n FROM reviews WHERE verified GROUP BY category, asin
) t QUALIFY n / sum(n) OVER () >= 0.0095
