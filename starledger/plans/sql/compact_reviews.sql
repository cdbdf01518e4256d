SELECT insert_seq, asin, user_id, parent_asin,
       title, text, rating, helpful_vote, verified_purchase, timestamp, ingest_ts
FROM current_reviews
