-- Product ids on two or more metadata rows, and whether the copies disagree.
SELECT category, asin, count(*) AS listing_rows, count(DISTINCT title) AS titles,
       count(DISTINCT price) AS prices,
       count(DISTINCT (title, brand, price)) > 1 AS conflicting
FROM products GROUP BY category, asin HAVING count(*) >= 2
