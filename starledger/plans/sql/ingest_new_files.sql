WITH due AS (
    SELECT min(file_path) AS file_path
    FROM dump_files ANTI JOIN ingested_files USING (file_name, checksum)
    WHERE ends_with(file_path, '.jsonl.gz')
    GROUP BY file_name, checksum
), both_sides AS (
    SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM reviews
    UNION ALL BY NAME
    SELECT * FROM cleaned_lines JOIN due USING (file_path) WHERE reason IS NULL
)
SELECT asin, user_id, parent_asin, rating, helpful_vote, timestamp, file_path AS source_file
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY asin, user_id, parent_asin
    ORDER BY timestamp DESC NULLS LAST, file_path DESC NULLS LAST, line_no DESC, insert_seq DESC
) = 1
