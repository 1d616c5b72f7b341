WITH kept AS (
  SELECT parent_asin, rating, CAST(year(make_timestamp("timestamp" * 1000)) AS INTEGER) AS review_year
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1 AND parent_asin IS NOT NULL AND "timestamp" IS NOT NULL
), years AS (
  SELECT parent_asin, review_year, count(*) AS review_count, avg(rating) AS avg_rating FROM kept GROUP BY ALL
), compared AS (
  SELECT y.*, count(*) AS earlier_count, avg(k.rating) AS earlier_avg_rating
  FROM years y JOIN kept k ON k.parent_asin = y.parent_asin AND k.review_year < y.review_year
  GROUP BY ALL
), scored AS (
  SELECT *, coalesce((avg_rating - earlier_avg_rating)
                     / nullif((SELECT stddev_samp(rating) FROM kept) * sqrt(1 / review_count + 1 / earlier_count), 0), 0) AS score
  FROM compared
)
SELECT *, score < -3 AS is_alert FROM scored
