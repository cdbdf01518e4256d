SELECT asin, user_id, parent_asin, title, text, rating, helpful_vote, verified_purchase, timestamp,
       year(make_timestamp(epoch_us(timestamp)))::INT AS review_year,
       i.insert_seq IS NOT NULL AS has_image,
       small_image_url, medium_image_url, large_image_url, attachment_type
FROM current_reviews LEFT JOIN current_images i USING (asin, user_id, parent_asin)
