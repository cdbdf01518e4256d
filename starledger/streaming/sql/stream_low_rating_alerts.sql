SELECT asin, date_trunc('hour', timestamp) - to_hours(back) AS window_start,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (raw_rating < 3) AS low_users
FROM cleaned_feed, range(6) AS hours(back)
WHERE raw_rating BETWEEN 1 AND 5
  AND timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at
GROUP BY asin, window_start HAVING low_users >= 3 AND 2 * low_users >= users
