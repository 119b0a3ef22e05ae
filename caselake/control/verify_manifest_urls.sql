SELECT manifest_key, entry_no::INTEGER AS entry_no, entry.url AS url,
       CASE WHEN entry.url IS NULL OR NOT starts_with(entry.url, 's3://') THEN 'bad_scheme'
            WHEN split_part(entry.url, '/', 3) != 'lake.example' THEN 'wrong_bucket'
            WHEN object_key IS NULL THEN 'missing'
            ELSE 'ok' END AS verdict,
       file_size
FROM (SELECT manifest_key, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM load_manifests)
LEFT JOIN lake_objects ON entry.url = 's3://lake.example/' || object_key
