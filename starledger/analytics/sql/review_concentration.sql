WITH activity AS (
    SELECT 'user' AS entity, count(*) AS reviews_each FROM current_reviews GROUP BY user_id
    UNION ALL
    SELECT 'product', count(*) FROM current_reviews GROUP BY asin
)
SELECT entity, reviews_each, count(*) AS entities,
       sum(count(*)) OVER busier / sum(count(*)) OVER everyone AS entity_share,
       sum(sum(reviews_each)) OVER busier / sum(sum(reviews_each)) OVER everyone AS review_share
FROM activity
GROUP BY entity, reviews_each
WINDOW everyone AS (PARTITION BY entity), busier AS (everyone ORDER BY reviews_each DESC)
