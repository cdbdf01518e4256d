WITH stored AS (
    SELECT *, make_timestamp(epoch_us(ingest_ts))::DATE AS load_date,
           epoch(ingest_ts) - epoch(timestamp) AS lag,
           insert_seq = min(insert_seq) OVER (PARTITION BY asin, user_id, parent_asin) AS is_first,
           insert_seq IN (SELECT insert_seq FROM current_reviews) AS is_current
    FROM reviews
)
SELECT load_date, count(DISTINCT ingest_ts) AS batches, count(*) AS rows_inserted,
       count(*) FILTER (is_first) AS new_keys, count(*) FILTER (is_current) AS still_current,
       count(*) FILTER (lag > 7 * 86400) AS late_rows, median(lag) AS median_lag_seconds
FROM stored
GROUP BY load_date
