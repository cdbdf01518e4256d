WITH names AS (
    SELECT unnest(['asin', 'user_id', 'parent_asin', 'title', 'text', 'rating', 'helpful_vote',
                   'verified_purchase', 'timestamp']) AS column_name
), cells AS (
    SELECT 'asin' AS column_name, asin AS value, length(asin) AS size FROM current_reviews
    UNION ALL SELECT 'user_id', user_id, length(user_id) FROM current_reviews
    UNION ALL SELECT 'parent_asin', parent_asin, length(parent_asin) FROM current_reviews
    UNION ALL SELECT 'title', title, length(title) FROM current_reviews
    UNION ALL SELECT 'text', text, length(text) FROM current_reviews
    UNION ALL SELECT 'rating', rating::VARCHAR, rating FROM current_reviews
    UNION ALL SELECT 'helpful_vote', helpful_vote::VARCHAR, helpful_vote FROM current_reviews
    UNION ALL SELECT 'verified_purchase', verified_purchase::VARCHAR, verified_purchase::INT
              FROM current_reviews
    UNION ALL SELECT 'timestamp', timestamp::VARCHAR, epoch(timestamp)::BIGINT FROM current_reviews
)
SELECT names.column_name, count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       min(size) AS min_value, max(size) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY names.column_name
