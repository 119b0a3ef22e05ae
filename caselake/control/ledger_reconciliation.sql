SELECT coalesce(f.table_name, l.table_name) AS table_name,
       CASE WHEN l.file_path IS NULL THEN 'new'
            WHEN f.file_path IS NULL THEN 'gone'
            WHEN l.file_etag = f.file_etag AND l.file_size = f.file_size THEN 'current'
            ELSE 'changed' END AS file_state,
       count(*) AS files,
       sum(coalesce(f.file_size, l.file_size, 0))::BIGINT AS total_bytes
FROM ${landed_files} f
FULL JOIN file_ledger l ON l.table_name = f.table_name AND l.file_path = f.file_path
GROUP BY 1, 2
