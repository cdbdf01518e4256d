SELECT asin, user_id, parent_asin, timestamp, rating, count(*) OVER earlier AS prior_count,
       avg(rating) OVER earlier AS prior_avg_rating,
       avg(rating) OVER last_year AS prior_year_avg_rating
FROM dated_reviews
WINDOW product AS (PARTITION BY asin ORDER BY epoch(timestamp)),
       earlier AS (product RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_year AS (product RANGE BETWEEN 365 * 86400 PRECEDING AND 1 PRECEDING)
