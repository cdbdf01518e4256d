SELECT file_name, count(*) AS loads, count(DISTINCT checksum) AS checksums,
       max(ingested_at) AS last_ingested_at,
       CASE WHEN file_name NOT IN (SELECT file_name FROM dump_files) THEN 'gone'
            WHEN file_name IN (SELECT file_name
                               FROM dump_files JOIN ingested_files USING (file_name, checksum))
                THEN 'present'
            WHEN count(checksum) = 0 THEN 'unverifiable'
            ELSE 'changed' END AS state
FROM ingested_files
GROUP BY file_name
