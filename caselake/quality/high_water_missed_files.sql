WITH feed_rows AS (
    SELECT 'call_logs' AS table_name, 'callcenters' AS folder, source_stem, load_timestamp
    FROM raw_call_logs WHERE call_id IS NOT NULL
    UNION ALL
    SELECT 'webforms', 'webforms', source_stem, load_timestamp FROM raw_webforms WHERE request_id IS NOT NULL
    UNION ALL
    SELECT 'social_media', 'socialmedias', source_stem, load_timestamp
    FROM raw_social_media WHERE complaint_id IS NOT NULL
), newest_rows AS (
    SELECT * FROM feed_rows
    QUALIFY load_timestamp IS NOT DISTINCT FROM max(load_timestamp) OVER (PARTITION BY table_name, source_stem)
), files AS (
    SELECT r.table_name, source_stem, load_timestamp AS file_stamp, processed_at, count(*) AS missed_rows
    FROM newest_rows r
    JOIN file_ledger l ON l.table_name = r.table_name
     AND file_path = 's3://lake.example/raw_datas/' || folder || '/' || source_stem || '.parquet'
    GROUP BY ALL
)
SELECT f.table_name, f.source_stem, f.file_stamp, f.processed_at, max(earlier.file_stamp) AS mark, f.missed_rows
FROM files f JOIN files earlier ON earlier.processed_at::DATE < f.processed_at::DATE
GROUP BY ALL
HAVING mark >= coalesce(f.file_stamp, mark)
