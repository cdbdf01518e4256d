WITH holdings AS (
    SELECT file_path, count(*) AS lines,
           count(*) OVER same_key AS files, min(file_path) OVER same_key AS first_file
    FROM cleaned_lines
    WHERE reason IS NULL
    GROUP BY asin, user_id, parent_asin, file_path
    WINDOW same_key AS (PARTITION BY asin, user_id, parent_asin)
)
SELECT file_path, sum(lines)::BIGINT AS valid_lines, count(*) AS distinct_keys,
       count(*) FILTER (files > 1) AS shared_keys,
       count(*) FILTER (first_file = file_path) AS first_keys
FROM holdings
GROUP BY file_path
