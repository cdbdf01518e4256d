WITH logs AS (
    SELECT 'reviews' AS table_name, insert_seq, asin, user_id, parent_asin, ingest_ts FROM reviews
    UNION ALL
    SELECT 'review_images', insert_seq, asin, user_id, parent_asin, ingest_ts FROM review_images
)
SELECT * FROM logs
WHERE user_id NOT IN (
    SELECT user_id FROM review_feed
    WHERE user_id <> ''
      AND epoch_us(received_at) - epoch_us(DATE '2025-01-15') BETWEEN 0 AND 86399999999)
