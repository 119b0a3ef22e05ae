SELECT f.*, if(l.file_path IS NULL, 'new', 'changed') AS reason
FROM ${landed_files} f
LEFT JOIN file_ledger l ON l.table_name = f.table_name AND l.file_path = f.file_path
WHERE l.file_etag IS DISTINCT FROM f.file_etag OR l.file_size IS DISTINCT FROM f.file_size
