WITH judged AS (
    SELECT file_path, timestamp, timestamp < TIMESTAMP '1970-02-01' AS too_early,
           epoch_us(timestamp) > epoch_us(arrived_at) AS too_late
    FROM cleaned_lines JOIN dump_files USING (file_path)
    WHERE reason IS NULL
)
SELECT file_path, count(*) AS valid_lines, count(*) FILTER (timestamp IS NULL) AS undated,
       count(*) FILTER (too_early) AS in_seconds, count(*) FILTER (too_late) AS in_future,
       min(timestamp) FILTER (NOT too_early AND NOT too_late) AS earliest,
       max(timestamp) FILTER (NOT too_early AND NOT too_late) AS latest
FROM judged
GROUP BY file_path
