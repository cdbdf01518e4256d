-- Current reviews whose time of writing is known, with its UTC day and month.
SELECT *, make_timestamp(epoch_us(timestamp))::DATE AS day, date_trunc('month', day)::DATE AS month
FROM current_reviews
WHERE timestamp IS NOT NULL
