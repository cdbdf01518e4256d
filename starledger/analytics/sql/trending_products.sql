WITH products AS (
    SELECT asin, count(*) FILTER (month(day) <= 6) AS prior_count,
           count(*) FILTER (month(day) > 6) AS recent_count,
           (recent_count + 1) / (prior_count + 1) AS growth,
           avg(rating) FILTER (month(day) <= 6) AS prior_avg_rating,
           avg(rating) FILTER (month(day) > 6) AS recent_avg_rating
    FROM dated_reviews
    WHERE year(day) = 2024
    GROUP BY asin HAVING recent_count >= 3
)
SELECT (row_number() OVER (ORDER BY growth DESC, recent_count DESC, asin))::INT AS rank, *
FROM products
QUALIFY rank <= 100
