-- The landing folder of each raw table.
SELECT *
FROM (VALUES ('customers', 'customers'), ('agents', 'agents'), ('webforms', 'webforms'),
             ('social_media', 'socialmedias'), ('call_logs', 'callcenters')) feeds (table_name, folder)
