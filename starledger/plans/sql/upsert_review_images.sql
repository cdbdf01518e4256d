WITH both_sides AS (
    SELECT * FROM review_images
    UNION ALL BY NAME
    SELECT feed_seq, asin, user_id, parent_asin, image.* FROM cleaned_feed WHERE valid AND has_image
)
SELECT asin, user_id, parent_asin,
       small_image_url, medium_image_url, large_image_url, attachment_type,
       CASE WHEN feed_seq IS NULL THEN 'kept'
            WHEN count(insert_seq) OVER same_key > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM both_sides
WINDOW same_key AS (PARTITION BY asin, user_id, parent_asin)
QUALIFY row_number() OVER (same_key ORDER BY feed_seq DESC NULLS LAST, insert_seq DESC) = 1
