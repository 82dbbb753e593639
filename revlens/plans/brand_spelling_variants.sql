-- Brands written several ways within a category, grouped by lower-cased trimmed name.
SELECT category, lower(trim(brand)) AS brand_key, count(DISTINCT brand) AS spellings,
       count(*) AS listing_rows, list_sort(list(DISTINCT brand)) AS variants
FROM products
WHERE length(trim(brand)) > 0
GROUP BY category, lower(trim(brand))
HAVING count(DISTINCT brand) >= 2
