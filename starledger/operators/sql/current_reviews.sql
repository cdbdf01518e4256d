-- Per key, the row with the latest timestamp; of equally late ones, the last inserted.
SELECT * FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY asin, user_id, parent_asin ORDER BY timestamp DESC NULLS LAST, insert_seq DESC
) = 1
