SELECT parent_asin, count(*) AS listing_count,
       count(DISTINCT (main_category, title, average_rating, rating_number, features, description, price, store, categories, details)) AS distinct_rows,
       count(DISTINCT price) AS distinct_prices, count(DISTINCT title) AS distinct_titles
FROM product_meta GROUP BY parent_asin HAVING count(*) > 1
