WITH spans AS (
    SELECT first(rating ORDER BY timestamp, insert_seq DESC) AS first_rating,
           last(rating ORDER BY timestamp, insert_seq) AS current_rating,
           (epoch(max(timestamp)) - epoch(min(timestamp))) / 86400 AS days
    FROM reviews WHERE timestamp IS NOT NULL
    GROUP BY asin, user_id, parent_asin
)
SELECT first_rating, current_rating, count(*) AS review_count, avg(days) AS avg_days
FROM spans WHERE days > 0
GROUP BY first_rating, current_rating
