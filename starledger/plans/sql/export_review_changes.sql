WITH earlier AS (
    SELECT asin, user_id, parent_asin,
           title, text, rating, helpful_vote, verified_purchase, timestamp
    FROM reviews
    WHERE ingest_ts < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY asin, user_id, parent_asin ORDER BY timestamp DESC NULLS LAST, insert_seq DESC
    ) = 1
), different AS (
    SELECT asin, user_id, parent_asin,
           title, text, rating, helpful_vote, verified_purchase, timestamp
    FROM current_reviews
    EXCEPT SELECT * FROM earlier
)
SELECT different.*, if(earlier.asin IS NULL, 'inserted', 'updated') AS change
FROM different LEFT JOIN earlier USING (asin, user_id, parent_asin)
