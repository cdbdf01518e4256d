WITH enriched AS (
    SELECT *, make_timestamp(epoch_us(timestamp))::DATE AS day,
           day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS pause,
           (sum(rating) OVER product - sum(rating) OVER own)
               / nullif(count(*) OVER product - count(*) OVER own, 0) AS others_mean
    FROM current_reviews
    WINDOW product AS (PARTITION BY asin), own AS (PARTITION BY asin, user_id)
)
SELECT user_id, count(*) AS total_reviews, avg(rating) AS avg_rating,
       avg(others_mean) AS others_avg_rating,
       min(timestamp) AS first_review, max(timestamp) AS last_review,
       count(DISTINCT day) AS active_days, nullif(max(pause), 0)::INT AS longest_pause_days
FROM enriched
GROUP BY user_id
