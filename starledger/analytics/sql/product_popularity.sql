SELECT asin, count(*) AS review_count,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       sum(greatest(helpful_vote, 0))::BIGINT AS total_helpful_votes,
       sum(least(helpful_vote, 0))::BIGINT AS total_negative_votes,
       count(DISTINCT user_id) AS unique_reviewers
FROM current_reviews
GROUP BY asin HAVING review_count >= 5
ORDER BY review_count DESC, asin LIMIT 100
