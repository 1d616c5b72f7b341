WITH clean AS (
  SELECT review_id, parent_asin, user_id, rating, title, text, "timestamp",
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY "timestamp", review_id) AS position
  FROM clean WHERE parent_asin IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT CASE WHEN position = 1 THEN 1 WHEN position <= 10 THEN 10 WHEN position <= 100 THEN 100
            WHEN position <= 1000 THEN 1000 WHEN position <= 10000 THEN 10000 ELSE 100000 END::BIGINT AS position_up_to,
       avg(is_helpful) AS helpful_rate, avg(helpful_vote) AS avg_helpful_votes, count(*) AS review_count
FROM placed GROUP BY 1
