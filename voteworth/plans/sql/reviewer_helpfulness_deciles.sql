WITH clean AS (
  SELECT review_id, parent_asin, user_id, rating, title, text, "timestamp",
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
), volumes AS (
  SELECT user_id, count(*) AS reviews, sum(is_helpful) AS helpful FROM clean GROUP BY user_id
), placed AS (
  SELECT *, ntile(10) OVER (ORDER BY reviews, user_id) AS decile FROM volumes
)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS reviewer_count, min(reviews) AS min_reviews,
       max(reviews) AS max_reviews, CAST(sum(reviews) AS BIGINT) AS review_count,
       sum(helpful) / sum(reviews) AS helpful_rate
FROM placed GROUP BY ALL
