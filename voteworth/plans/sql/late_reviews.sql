SELECT review_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds("timestamp")) AS review_time, ingested_at,
       CAST(floor((epoch_us(ingested_at) - "timestamp" * 1000) / 86400000000) AS BIGINT) AS lag_days
FROM reviews
WHERE "timestamp" IS NOT NULL AND (epoch_us(ingested_at) - "timestamp" * 1000 > 30 * 86400000000)
QUALIFY row_number() OVER (PARTITION BY review_id) = 1
