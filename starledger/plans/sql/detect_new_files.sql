WITH judged AS (
    SELECT file_path,
           CASE
               WHEN NOT ends_with(file_path, '.jsonl.gz') THEN 'ignored'
               WHEN EXISTS (FROM ingested_files m
                            WHERE m.file_name = f.file_name AND m.checksum = f.checksum) THEN 'done'
               WHEN EXISTS (FROM dump_files o
                            WHERE o.file_name = f.file_name AND o.checksum = f.checksum
                              AND o.file_path < f.file_path AND ends_with(o.file_path, '.jsonl.gz'))
                   THEN 'repeat'
               WHEN EXISTS (FROM ingested_files m WHERE m.file_name = f.file_name) THEN 'changed'
               WHEN EXISTS (FROM ingested_files m WHERE m.checksum = f.checksum) THEN 'renamed'
               ELSE 'new'
           END AS status,
           (SELECT make_timestamp(epoch_us(max(ingested_at)))
            FROM ingested_files m WHERE m.file_name = f.file_name) AS last_ingested_at
    FROM dump_files f
)
SELECT file_path, status, status IN ('changed', 'renamed', 'new') AS due, last_ingested_at
FROM judged
