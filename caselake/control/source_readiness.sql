SELECT *, files > 0 AS ready, min(files) OVER () > 0 AS all_ready
FROM (
    SELECT 'raw_datas/' || folder || '/' AS prefix,
           (SELECT count(*) FROM lake_objects WHERE starts_with(object_key, 'raw_datas/' || folder || '/')) AS files
    FROM unnest(['customers', 'agents', 'webforms', 'socialmedias', 'callcenters']) folders (folder)
)
