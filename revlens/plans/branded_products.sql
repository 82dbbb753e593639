-- Product rows with a non-empty brand.
SELECT asin, category, title, brand, price FROM products WHERE length(brand) > 0
