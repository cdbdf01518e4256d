-- The lines of all dumps, with `record` set for those that are exactly one strict JSON object.
-- DuckDB also takes trailing commas, NaN and Infinity, so those are looked for outside strings.
SELECT file_path, line_no, line,
       CASE WHEN json_valid(line)
             AND regexp_matches(line, '^\s*\{')
             AND NOT regexp_matches(
                 regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
            THEN line END AS record
FROM dump_lines
WHERE ends_with(file_path, '.jsonl.gz')
