SELECT table_name, count(*) FILTER (load_timestamp >= TIMESTAMP '2026-01-14 12:00:00') AS recent_rows,
       recent_rows > 0 AS fresh, max(load_timestamp) AS newest_load
FROM unnest(['customers', 'agents', 'webforms', 'social_media', 'call_logs']) names (table_name)
LEFT JOIN ${raw_lineage} USING (table_name)
GROUP BY table_name
