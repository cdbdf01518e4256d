SELECT insert_seq, asin, user_id, parent_asin,
       small_image_url, medium_image_url, large_image_url, attachment_type, ingest_ts
FROM current_images
