SELECT coalesce(file_path, '(total)') AS file_path,
       count(DISTINCT file_path) AS files_processed,
       count(line) AS lines_read,
       count(line) - count(reason) AS total_inserted,
       count(*) FILTER (reason IS NULL AND has_image) AS images_processed,
       count(reason) AS errors
FROM dump_files LEFT JOIN cleaned_lines USING (file_path)
WHERE ends_with(file_path, '.jsonl.gz')
GROUP BY ROLLUP (file_path)
