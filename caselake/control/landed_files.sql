-- The Parquet objects of the five landing folders, with the table that each loads into.
SELECT table_name, 's3://lake.example/' || object_key AS file_path, trim(file_etag, '"') AS file_etag,
       file_size, last_modified
FROM lake_objects
JOIN ${feed_folders} ON starts_with(object_key, 'raw_datas/' || folder || '/')
WHERE object_key ILIKE '%.parquet'
