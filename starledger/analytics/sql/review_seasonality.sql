WITH timed AS (
    SELECT rating, make_timestamp(epoch_us(timestamp)) AS moment
    FROM dated_reviews WHERE month <> DATE '1970-01-01'
), placed AS (
    SELECT 'month' AS cycle, month(moment) AS position, 12 AS length, rating FROM timed
    UNION ALL SELECT 'weekday', isodow(moment), 7, rating FROM timed
    UNION ALL SELECT 'hour', hour(moment), 24, rating FROM timed
)
SELECT cycle, position::INT AS position, count(*) AS review_count, avg(rating) AS avg_rating,
       count(*) * length / (SELECT count(*) FROM timed) AS volume_index
FROM placed
GROUP BY cycle, position, length
