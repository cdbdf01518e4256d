WITH fresh AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM cleaned_feed
    WHERE user_id <> '' AND timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS sitting
    FROM fresh
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(DISTINCT feed_seq) AS records, count(DISTINCT asin) AS products
FROM numbered
GROUP BY user_id, sitting
