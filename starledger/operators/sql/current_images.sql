-- Per key, the image row inserted last.
SELECT * FROM review_images
QUALIFY row_number() OVER (PARTITION BY asin, user_id, parent_asin ORDER BY insert_seq DESC) = 1
