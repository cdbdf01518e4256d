SELECT year(month)::INT AS year, month(month)::INT AS month, dated_reviews.month AS date,
       count(*) AS review_count, avg(rating) AS avg_rating,
       count(DISTINCT asin) AS unique_products, count(DISTINCT user_id) AS unique_users
FROM dated_reviews
GROUP BY ALL ORDER BY date LIMIT 1000
