SELECT DISTINCT asin, user_id, parent_asin,
       (asin, user_id, parent_asin) IN (SELECT asin, user_id, parent_asin FROM reviews)
           AS in_reviews,
       (asin, user_id, parent_asin) IN (SELECT asin, user_id, parent_asin FROM review_images)
           AS in_review_images
FROM cleaned_feed
SEMI JOIN (FROM reviews UNION ALL BY NAME FROM review_images) USING (asin, user_id, parent_asin)
