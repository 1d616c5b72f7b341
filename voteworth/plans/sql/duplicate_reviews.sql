SELECT review_id, count(*) AS copies,
       count(DISTINCT (rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase, ingested_at)) AS distinct_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM reviews GROUP BY review_id HAVING count(*) > 1
