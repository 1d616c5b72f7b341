WITH clean AS (
  SELECT review_id, parent_asin, user_id, rating, text, images, "timestamp", verified_purchase,
         coalesce(helpful_vote, 0) AS helpful_vote,
         CASE WHEN coalesce(helpful_vote, 0) >= 1 THEN 1 ELSE 0 END AS is_helpful
  FROM reviews
  WHERE text IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
), enriched AS (
  SELECT *,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS review_date,
         CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS INTEGER) AS review_year,
         CAST(month(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS INTEGER) AS review_month,
         CAST(length(text) AS INTEGER) AS text_length,
         CASE WHEN length(text) < 50 THEN 'very_short' WHEN length(text) < 150 THEN 'short'
              WHEN length(text) < 300 THEN 'medium' WHEN length(text) < 500 THEN 'long'
              WHEN length(text) < 1000 THEN 'very_long' ELSE 'extremely_long' END AS text_length_bin,
         CAST(len(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS INTEGER) AS word_count,
         CASE WHEN len(images) > 0 THEN 'With Photos' ELSE 'Text Only' END AS has_images,
         CASE WHEN verified_purchase THEN 'Verified' ELSE 'Unverified' END AS purchase_type
  FROM clean
), docs AS (
  SELECT review_id, is_helpful, rating,
         list_filter(
           CASE WHEN text = '' THEN ['']
                WHEN regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END,
           lambda t: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t)) AS tokens
  FROM clean WHERE length(text) > 0
), tf AS (
  SELECT review_id, is_helpful, term, count(*) AS tf
  FROM (SELECT review_id, is_helpful, unnest(tokens) AS term FROM docs)
  GROUP BY review_id, is_helpful, term
), stats AS (
  SELECT term, sum(tf) AS total_count, count(*) AS doc_freq FROM tf GROUP BY term
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index,
         term, CAST(total_count AS BIGINT) AS total_count, doc_freq
  FROM stats ORDER BY total_count DESC, term LIMIT 5000
), weights AS (
  SELECT v.*, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab v
)
, v AS (SELECT count(*) AS n FROM vocab)
SELECT review_id, feature_index, value FROM (
  SELECT tf.review_id, w.term_index AS feature_index, tf.tf * w.idf AS value FROM tf JOIN weights w USING (term)
  UNION ALL
  SELECT review_id, CAST((SELECT n FROM v) AS INTEGER), CAST(length(text) AS DOUBLE) FROM clean WHERE length(text) > 0
  UNION ALL
  SELECT review_id, CAST((SELECT n FROM v) + 1 AS INTEGER),
         CAST(len(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS DOUBLE) FROM clean WHERE length(text) > 0
) WHERE value <> 0
