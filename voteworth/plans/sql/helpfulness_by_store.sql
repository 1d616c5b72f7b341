WITH clean AS (
  SELECT review_id, parent_asin,
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
)
SELECT m.store, avg(c.is_helpful) AS helpful_rate, avg(c.helpful_vote) AS avg_helpful_votes, count(*) AS review_count
FROM clean c LEFT JOIN product_meta m ON c.parent_asin = m.parent_asin
GROUP BY m.store ORDER BY m.store NULLS FIRST
