WITH compared AS (
    SELECT file_path, insert_seq IS NULL AS is_new,
           coalesce(epoch(l.timestamp), '-inf') AS own, coalesce(epoch(r.timestamp), '-inf') AS kept
    FROM cleaned_lines l LEFT JOIN current_reviews r USING (asin, user_id, parent_asin)
    WHERE reason IS NULL
)
SELECT file_path, count(*) FILTER (is_new) AS new_lines,
       count(*) FILTER (NOT is_new AND own > kept) AS newer_lines,
       count(*) FILTER (NOT is_new AND own = kept) AS same_lines,
       count(*) FILTER (NOT is_new AND own < kept) AS older_lines
FROM compared
GROUP BY file_path
