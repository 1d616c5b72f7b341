WITH unique_reviews AS (
  SELECT review_id, rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase, ingested_at FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1
)
SELECT * FROM unique_reviews
