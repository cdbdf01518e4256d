WITH RECURSIVE starred AS (
    SELECT asin, user_id, rating, avg(rating) OVER () AS mean
    FROM current_reviews
    WHERE rating BETWEEN 1 AND 5
), fitted AS (
    SELECT 0 AS pass, *, 0::DOUBLE AS product_offset, 0::DOUBLE AS user_offset FROM starred
    UNION ALL
    SELECT pass + 1, asin, user_id, rating, mean, new_offset,
           sum(rating - mean - new_offset) OVER author / (count(*) OVER author + 5)
    FROM (
        SELECT *, sum(rating - mean - user_offset) OVER product / (count(*) OVER product + 5)
                  AS new_offset
        FROM fitted
        WHERE pass < 10
        WINDOW product AS (PARTITION BY asin)
    )
    WINDOW author AS (PARTITION BY user_id)
)
SELECT asin, count(*) AS review_count, avg(rating) AS avg_rating,
       any_value(mean + product_offset) AS adjusted_rating
FROM fitted
WHERE pass = 10
GROUP BY asin
