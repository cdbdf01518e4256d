SELECT asin, user_id, parent_asin, insert_seq, rating, helpful_vote, timestamp,
       insert_seq NOT IN (SELECT insert_seq FROM current_reviews) AS replaced_since
FROM reviews
WHERE ingest_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY asin, user_id, parent_asin ORDER BY timestamp DESC NULLS LAST, insert_seq DESC
) = 1
