SELECT asin, user_id, parent_asin, title, text, rating, helpful_vote, verified_purchase, timestamp
FROM merged_reviews
WHERE NOT was_stored
