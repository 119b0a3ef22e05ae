-- The table, file and load time of every raw row.
SELECT 'customers' AS table_name, source_stem, load_timestamp FROM raw_customers
UNION ALL SELECT 'agents', source_stem, load_timestamp FROM raw_agents
UNION ALL SELECT 'webforms', source_stem, load_timestamp FROM raw_webforms
UNION ALL SELECT 'social_media', source_stem, load_timestamp FROM raw_social_media
UNION ALL SELECT 'call_logs', source_stem, load_timestamp FROM raw_call_logs
