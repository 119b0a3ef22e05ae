WITH inputs AS (
    SELECT CASE WHEN starts_with(file_key, 'customers/') AND file_key ILIKE '%.csv' THEN 'customers'
                WHEN file_key LIKE 'call logs/%.csv' THEN 'call_logs'
                WHEN starts_with(file_key, 'social_medias/') AND file_key ILIKE '%.json' THEN 'social_media'
           END AS feed,
           file_key AS input_name, regexp_replace(string_split(file_key, '/')[-1], '\.[^.]*\z', '') AS stem
    FROM source_lines
    UNION SELECT 'webforms', table_name, table_name FROM webform_shards WHERE table_schema = 'intake'
    UNION SELECT 'agents', 'agents', 'agents'
), judged AS (
    SELECT feed, input_name, 'raw_datas/' || folder || '/' || stem || '.parquet' AS output_key,
           CASE WHEN feed IS NULL THEN 'other prefix or ending'
                WHEN output_key IN (SELECT object_key FROM lake_objects) THEN 'landed before'
                WHEN input_name > min(input_name) OVER (PARTITION BY feed, stem) THEN 'name taken' END AS reason
    FROM inputs LEFT JOIN ${feed_folders} ON table_name = feed
)
SELECT feed, input_name, output_key,
       CASE WHEN feed IS NULL THEN 'ignore' WHEN reason IS NULL THEN 'read' ELSE 'skip' END AS action, reason
FROM judged
