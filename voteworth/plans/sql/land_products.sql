SELECT parent_asin, main_category, title, average_rating, rating_number, features, description, price, store, categories, details FROM product_meta
