WITH stored AS (
    SELECT 'reviews' AS table_name, * FROM reviews
    UNION ALL BY NAME
    SELECT 'review_images' AS table_name, * FROM review_images
)
SELECT table_name, asin, user_id, parent_asin, count(*) AS copies,
       count(DISTINCT (title, text, rating, helpful_vote, verified_purchase, timestamp,
                       small_image_url, medium_image_url, large_image_url, attachment_type))
           AS distinct_versions,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM stored
GROUP BY ALL HAVING copies > 1
