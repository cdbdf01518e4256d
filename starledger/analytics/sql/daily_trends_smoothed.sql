WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated_reviews
), echoes AS (
    SELECT day + age::INT AS day, age, rating, user_id FROM dated_reviews, range(28) AS ages(age)
)
SELECT day, count(*) FILTER (age = 0) AS review_count, count(*) FILTER (age < 7) AS count_7d,
       avg(rating) FILTER (age < 7) AS avg_rating_7d, count(DISTINCT user_id) AS active_users_28d
FROM calendar LEFT JOIN echoes USING (day)
GROUP BY day
