WITH files AS (
    SELECT table_name, source_stem, max(version) AS versions, count(*) AS rows_in_table,
           count(*) FILTER (version = 1) AS rows_last_loaded
    FROM (SELECT *, dense_rank() OVER (PARTITION BY table_name, source_stem ORDER BY load_timestamp DESC NULLS FIRST)
                        AS version
          FROM ${raw_lineage})
    GROUP BY ALL
)
SELECT f.*, rows_loaded AS rows_recorded, rows_loaded IS NOT DISTINCT FROM rows_last_loaded AS agrees
FROM files f
JOIN ${feed_folders} USING (table_name)
LEFT JOIN file_ledger l ON l.table_name = f.table_name
      AND file_path = 's3://lake.example/raw_datas/' || folder || '/' || source_stem || '.parquet'
