SELECT asin, user_id, parent_asin, title, text, rating, helpful_vote, verified_purchase, timestamp,
       CASE WHEN feed_seq IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM merged_reviews
