SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(*) - count(DISTINCT feed_seq) AS redeliveries,
       count(DISTINCT feed_seq) FILTER (NOT valid) AS invalid_records,
       count(DISTINCT feed_seq) FILTER (valid) AS valid_records,
       count(DISTINCT feed_seq) FILTER (valid AND timestamp < received_at - INTERVAL 24 HOUR)
           AS late_records,
       count(DISTINCT feed_seq) FILTER (valid AND has_image) AS with_images
FROM cleaned_feed
GROUP BY hour_start
