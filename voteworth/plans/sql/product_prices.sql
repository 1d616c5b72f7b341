SELECT parent_asin, price, TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS price_numeric
FROM product_meta
