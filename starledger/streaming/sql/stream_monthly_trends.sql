SELECT year(day)::INT AS year, month(day)::INT AS month,
       count(*) AS review_count, avg(rating) AS avg_rating,
       count(DISTINCT asin) AS unique_products, count(DISTINCT user_id) AS unique_users
FROM dated_reviews
GROUP BY 1, 2
