SELECT asin, day, count(*) AS review_count,
       coalesce(sum(count(*)) OVER four_weeks, 0)::BIGINT AS prior_count,
       avg(rating) AS avg_rating, count(*) FILTER (NOT verified_purchase) AS unverified_count
FROM dated_reviews
GROUP BY asin, day
WINDOW four_weeks AS (
    PARTITION BY asin ORDER BY day
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY review_count >= 5 AND 28 * review_count >= 10 * prior_count
