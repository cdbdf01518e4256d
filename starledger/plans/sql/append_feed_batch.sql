SELECT feed_seq, asin, user_id, parent_asin,
       title, text, rating, helpful_vote, verified_purchase, timestamp
FROM cleaned_feed
WHERE valid
