SELECT asin, count(*) AS review_count, avg(rating) AS avg_rating,
       sum(greatest(helpful_vote, 0))::BIGINT AS total_helpful_votes,
       sum(least(helpful_vote, 0))::BIGINT AS total_negative_votes,
       max(timestamp) AS last_review
FROM current_reviews
GROUP BY asin
