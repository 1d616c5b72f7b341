WITH ch AS (SELECT * FROM product_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
latest AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT DISTINCT parent_asin, title, price, CAST(NULL AS TIMESTAMPTZ) AS updated_at FROM product_meta m
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.parent_asin = m.parent_asin)
UNION ALL
SELECT parent_asin, title, price, changed_at AS updated_at FROM latest WHERE NOT is_deleted
