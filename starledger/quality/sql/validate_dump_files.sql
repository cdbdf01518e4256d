WITH lines AS (
    SELECT *, min(line_no) FILTER (record IS NULL) OVER (PARTITION BY file_path) AS first_bad
    FROM dump_objects
)
SELECT file_path, count(line) AS line_count, count(line) - count(record) AS malformed_lines,
       min(first_bad) AS first_malformed_line,
       count(line) FILTER (first_bad IS NULL OR line_no < first_bad) AS readable_lines,
       malformed_lines = 0 AS passed
FROM dump_files LEFT JOIN lines USING (file_path)
WHERE ends_with(file_path, '.jsonl.gz')
GROUP BY file_path
