SELECT count(*) AS total_reviews,
       count(DISTINCT asin) AS unique_products, count(DISTINCT user_id) AS unique_users,
       min(timestamp) AS min_date, max(timestamp) AS max_date
FROM current_reviews
