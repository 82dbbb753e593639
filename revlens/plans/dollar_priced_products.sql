-- Product rows whose price starts with a dollar sign.
SELECT asin, category, title, brand, price FROM products WHERE starts_with(price, '$')
