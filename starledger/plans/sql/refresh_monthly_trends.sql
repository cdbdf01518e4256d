WITH earlier AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(timestamp)))::DATE AS month FROM reviews
    WHERE ingest_ts < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY asin, user_id, parent_asin ORDER BY timestamp DESC NULLS LAST, insert_seq DESC
    ) = 1
)
SELECT month, count(*) - count(asin) AS previous_count, count(asin) AS review_count,
       avg(rating) AS avg_rating,
       count(DISTINCT asin) AS unique_products, count(DISTINCT user_id) AS unique_users
FROM (FROM earlier UNION ALL BY NAME FROM dated_reviews)
WHERE month IS NOT NULL
GROUP BY month
