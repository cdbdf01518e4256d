-- Per key, the winner among the stored rows and the valid feed records.
WITH both_sides AS (
    SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM reviews
    UNION ALL BY NAME
    SELECT * FROM cleaned_feed WHERE valid
)
SELECT *, count(insert_seq) OVER same_key > 0 AS was_stored
FROM both_sides
WINDOW same_key AS (PARTITION BY asin, user_id, parent_asin)
QUALIFY row_number() OVER (
    same_key ORDER BY timestamp DESC NULLS LAST, feed_seq DESC NULLS LAST, insert_seq DESC
) = 1
