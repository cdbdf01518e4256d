WITH ranked AS (
    SELECT month, asin, count(*) AS review_count,
           review_count / sum(review_count) OVER (PARTITION BY month) AS month_share,
           (row_number() OVER (PARTITION BY month ORDER BY review_count DESC, asin))::INT AS rank
    FROM dated_reviews
    GROUP BY month, asin
)
SELECT r.month, r.rank, r.asin, r.review_count, r.month_share, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.asin = r.asin AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.rank <= 10
