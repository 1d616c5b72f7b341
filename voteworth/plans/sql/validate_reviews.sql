SELECT review_id,
  CASE WHEN text IS NULL THEN 'missing_text' WHEN rating IS NULL THEN 'missing_rating'
       WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range' WHEN "timestamp" IS NULL THEN 'missing_timestamp' END AS reason
FROM reviews
WHERE text IS NULL OR rating IS NULL OR rating < 1 OR rating > 5 OR "timestamp" IS NULL
QUALIFY row_number() OVER (PARTITION BY review_id) = 1
