WITH clean AS (
  SELECT review_id, parent_asin, user_id, rating, title, text, "timestamp",
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
)
SELECT parent_asin,
       CAST(row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC, review_id) AS INTEGER) AS rank,
       review_id, helpful_vote, rating, title, text
FROM clean WHERE is_helpful = 1 AND parent_asin IS NOT NULL
QUALIFY rank <= 3
