SELECT asin, user_id, parent_asin, rating, helpful_vote, timestamp, feed_seq FROM merged_reviews
