WITH halves AS (
    SELECT asin, month(day) > 6 AS is_recent, count(*) AS n, avg(rating) AS mean,
           (var_samp(rating) + 1 / 12) / count(*) AS squared_error
    FROM dated_reviews
    WHERE year(day) = 2024 AND rating BETWEEN 1 AND 5
    GROUP BY asin, is_recent HAVING n >= 5
)
SELECT asin, p.n AS prior_count, r.n AS recent_count,
       p.mean AS prior_avg_rating, r.mean AS recent_avg_rating,
       (r.mean - p.mean) / sqrt(p.squared_error + r.squared_error) AS t_score
FROM halves p JOIN halves r USING (asin)
WHERE r.is_recent AND NOT p.is_recent AND round(abs(t_score), 9) >= 2
