WITH versions AS (
    SELECT * FROM reviews
    WHERE timestamp IS NOT NULL
    QUALIFY insert_seq = max(insert_seq) OVER (PARTITION BY asin, user_id, parent_asin, timestamp)
)
SELECT asin, user_id, parent_asin, (row_number() OVER edits)::INT AS version,
       timestamp AS valid_from, lead(timestamp) OVER edits AS valid_to,
       rating, lag(rating) OVER edits AS previous_rating,
       title <> lag(title) OVER edits OR text <> lag(text) OVER edits AS text_changed
FROM versions
WINDOW edits AS (PARTITION BY asin, user_id, parent_asin ORDER BY timestamp)
