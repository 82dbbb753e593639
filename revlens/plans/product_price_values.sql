-- Price text parsed to a number: the text after the last '$'.
SELECT asin, category, price,
       CASE WHEN regexp_full_match(regexp_extract(price, '([^$]*)$', 1),
                                   ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
            THEN TRY_CAST(trim(regexp_extract(price, '([^$]*)$', 1)) AS DOUBLE) END AS price_num
FROM products
