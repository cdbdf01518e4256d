SELECT user_id, count(*) AS total_reviews,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT asin) AS unique_products,
       sum(greatest(helpful_vote, 0))::BIGINT AS total_helpful_votes,
       sum(least(helpful_vote, 0))::BIGINT AS total_negative_votes,
       count(*) FILTER (verified_purchase) AS verified_purchases,
       verified_purchases / total_reviews AS verified_ratio,
       total_helpful_votes::DOUBLE AS helpfulness_ratio
FROM current_reviews
GROUP BY user_id HAVING total_reviews >= 3
ORDER BY total_reviews DESC, user_id LIMIT 1000
