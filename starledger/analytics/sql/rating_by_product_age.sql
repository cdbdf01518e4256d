WITH aged AS (
    SELECT asin, rating, rating - avg(rating) OVER (PARTITION BY asin) AS deviation,
           date_diff('month', min(month) OVER (PARTITION BY asin), month)::INT AS age_months
    FROM dated_reviews
    WHERE rating BETWEEN 1 AND 5 AND month <> DATE '1970-01-01'
)
SELECT age_months, count(DISTINCT asin) AS products, count(*) AS review_count,
       avg(rating) AS avg_rating, avg(deviation) AS avg_deviation
FROM aged
GROUP BY age_months
