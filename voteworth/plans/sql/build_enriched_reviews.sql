WITH clean AS (
  SELECT review_id, parent_asin, user_id, rating, text, images, "timestamp", verified_purchase,
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
), enriched AS (
  SELECT *,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS review_date,
         CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS INTEGER) AS review_year,
         CAST(month(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS INTEGER) AS review_month,
         CAST(length(text) AS INTEGER) AS text_length,
         CASE WHEN length(text) < 50 THEN 'very_short' WHEN length(text) < 150 THEN 'short'
              WHEN length(text) < 300 THEN 'medium' WHEN length(text) < 500 THEN 'long'
              WHEN length(text) < 1000 THEN 'very_long' ELSE 'extremely_long' END AS text_length_bin,
         CAST(len(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS INTEGER) AS word_count,
         CASE WHEN len(images) > 0 THEN 'With Photos' ELSE 'Text Only' END AS has_images,
         CASE WHEN verified_purchase THEN 'Verified' ELSE 'Unverified' END AS purchase_type
  FROM clean
)
SELECT review_id, parent_asin, rating, text, CAST(helpful_vote AS BIGINT) AS helpful_vote, is_helpful, verified_purchase,
       review_date, review_year, review_month, text_length, text_length_bin, word_count, has_images
FROM enriched
