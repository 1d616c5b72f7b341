SELECT review_id, rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase, ingested_at FROM reviews
