WITH labelled AS (
    SELECT *, coalesce(year(make_timestamp(epoch_us(timestamp)))::VARCHAR, 'unknown') AS y,
           rating::VARCHAR AS r, verified_purchase::VARCHAR AS v
    FROM current_reviews
)
SELECT coalesce(y, 'all') AS year, coalesce(r, 'all') AS rating, coalesce(v, 'all') AS verified,
       count(*) AS review_count, avg(labelled.rating) AS avg_rating,
       count(DISTINCT asin) AS unique_products, count(DISTINCT user_id) AS unique_users,
       sum(greatest(helpful_vote, 0))::BIGINT AS total_helpful_votes
FROM labelled
GROUP BY CUBE (y, r, v) HAVING review_count > 0
