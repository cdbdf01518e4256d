SELECT asin, user_id, parent_asin, feed_seq, received_at, rating, helpful_vote, timestamp
FROM cleaned_feed ANTI JOIN reviews USING (asin, user_id, parent_asin)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY asin, user_id, parent_asin ORDER BY feed_seq) = 1
