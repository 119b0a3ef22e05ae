SELECT object_key, file_size, last_modified,
       date_sub('day', last_modified, TIMESTAMP '2026-01-15 12:00:00') AS age_days
FROM lake_objects
WHERE starts_with(object_key, 'temp_manifests_folder/') AND last_modified < TIMESTAMP '2026-01-08 12:00:00'
