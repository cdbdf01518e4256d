SELECT rating, count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM current_reviews
GROUP BY rating
