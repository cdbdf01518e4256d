WITH products AS (
    SELECT asin, count(*) AS n, avg(rating) AS mean,
           row_number() OVER (ORDER BY n DESC, asin) AS place
    FROM current_reviews GROUP BY asin HAVING n >= 5
), months AS (
    SELECT month::VARCHAR AS label, count(*) AS n, avg(rating) AS mean
    FROM dated_reviews GROUP BY month ORDER BY month LIMIT 1000
), users AS (
    SELECT user_id, count(*) AS n, sum(greatest(helpful_vote, 0)) AS votes
    FROM current_reviews GROUP BY user_id HAVING n >= 3 ORDER BY n DESC, user_id LIMIT 1000
)
SELECT 'rating_bar' AS panel, rating::VARCHAR AS label, rating::DOUBLE AS x, count(*)::DOUBLE AS y
FROM current_reviews GROUP BY rating
UNION ALL SELECT 'top_products', asin, place, n FROM products WHERE place <= 20
UNION ALL SELECT 'rating_vs_count', asin, n, mean FROM products WHERE place <= 100
UNION ALL SELECT 'monthly_reviews', label, NULL, n FROM months
UNION ALL SELECT 'monthly_rating', label, NULL, mean FROM months
UNION ALL SELECT 'activity_helpfulness', user_id, n, votes FROM users
