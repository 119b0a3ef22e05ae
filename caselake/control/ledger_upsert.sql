WITH batch AS ${changed_files}
SELECT table_name, file_path, file_etag, file_size, date_trunc('second', last_modified) AS last_modified,
       TIMESTAMP '2026-01-15 12:00:00' AS processed_at,
       (SELECT count(*) FROM ${raw_lineage} r
        WHERE r.table_name = b.table_name AND r.source_stem = string_split(b.file_path, '/')[-1][:-9]) AS rows_loaded
FROM batch b
UNION ALL
SELECT * FROM file_ledger ANTI JOIN batch USING (table_name, file_path)
