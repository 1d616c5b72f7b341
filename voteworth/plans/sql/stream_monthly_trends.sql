WITH clean AS (
  SELECT review_id, "timestamp", ingested_at,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
), counted AS (
  SELECT strftime(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER), '%Y-%m') AS year_month, is_helpful
  FROM clean WHERE "timestamp" IS NOT NULL AND NOT (epoch_us(ingested_at) - "timestamp" * 1000 > 30 * 86400000000)
)
SELECT year_month, count(*) AS monthly_count, CAST(sum(is_helpful) AS BIGINT) AS helpful_count,
       sum(is_helpful) / count(*) AS monthly_helpful_rate
FROM counted GROUP BY year_month
