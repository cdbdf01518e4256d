SELECT asin, count(*) AS review_count, avg(rating) AS avg_rating,
       median(rating::DOUBLE) AS median_rating, stddev_pop(rating) AS rating_stddev,
       avg((rating <= 2)::INT) AS low_share, avg((rating >= 4)::INT) AS high_share,
       avg(verified_purchase::INT) AS verified_share,
       sum(greatest(helpful_vote, 0))::BIGINT AS total_helpful_votes,
       min(timestamp) AS first_review, max(timestamp) AS last_review
FROM current_reviews
GROUP BY asin
