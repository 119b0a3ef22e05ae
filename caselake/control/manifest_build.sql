WITH pending AS ${changed_files},
names AS (
    SELECT table_name, md5('[''' || string_agg(file_path, ''', ''' ORDER BY file_path) || ''']')[:8] AS fingerprint
    FROM pending
    GROUP BY table_name
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY file_path) AS entry_no, file_path AS url,
       true AS mandatory, file_size AS content_length,
       'temp_manifests_folder/manifest_' || fingerprint || '.json' AS manifest_key
FROM pending JOIN names USING (table_name)
