SELECT verified_purchase, count(*) AS count, avg(rating) AS avg_rating
FROM current_reviews
GROUP BY ALL
