-- Accounts holding at least 0.1% of all verified review rows.
SELECT reviewerID, n AS rows, n / sum(n) OVER () AS share FROM (
  SELECT reviewerID, count(*) AS n FROM reviews WHERE verified GROUP BY reviewerID
) t QUALIFY n / sum(n) OVER () >= 0.001
