WITH totals AS (
    SELECT count(*) FILTER (rating IN (1, 2)) AS low, count(*) FILTER (rating IN (4, 5)) AS high
    FROM current_reviews
)
SELECT term, count(*) FILTER (rating IN (1, 2)) AS low_reviews,
       count(*) FILTER (rating IN (4, 5)) AS high_reviews,
       ((low_reviews + 1) / (low + 2)) / ((high_reviews + 1) / (high + 2)) AS low_lift
FROM review_terms, totals
GROUP BY term, low, high HAVING low_reviews + high_reviews >= 5
