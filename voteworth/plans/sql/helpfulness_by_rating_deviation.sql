WITH clean AS (
  SELECT review_id, parent_asin, user_id, rating, title, text, "timestamp",
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
), compared AS (
  SELECT *, count(*) OVER product AS n, sum(rating) OVER product AS stars
  FROM clean WHERE parent_asin IS NOT NULL WINDOW product AS (PARTITION BY parent_asin)
)
SELECT CAST(round(rating - (stars - rating) / (n - 1)) AS INTEGER) AS deviation,
       avg(is_helpful) AS helpful_rate, avg(helpful_vote) AS avg_helpful_votes, count(*) AS review_count
FROM compared WHERE n > 1 GROUP BY 1
