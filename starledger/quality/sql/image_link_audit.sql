WITH flagged AS (
    SELECT asin, user_id, parent_asin, r.insert_seq IS NULL AS no_review,
           coalesce(small_image_url = '' OR medium_image_url = '' OR large_image_url = '', true)
               AS missing_url,
           count(nullif(large_image_url, '')) OVER (PARTITION BY large_image_url) > 1 AS shared_url
    FROM current_images LEFT JOIN current_reviews r USING (asin, user_id, parent_asin)
)
SELECT * FROM flagged WHERE no_review OR missing_url OR shared_url
