WITH forms AS (SELECT * FROM webform_shards WHERE table_schema = 'intake'),
time_texts AS (SELECT table_name, unnest([request_date, resolution_date, webformgenerationdate]) AS text FROM forms),
times AS (SELECT text, date_trunc('millisecond', time) AS time FROM ${parsed_times})
SELECT request_id, customerid, complaint_category, agentid, resolutionstatus,
       (SELECT time FROM times WHERE text = forms.request_date) AS request_date,
       (SELECT time FROM times WHERE text = forms.resolution_date) AS resolution_date,
       (SELECT time FROM times WHERE text = forms.webformgenerationdate) AS webformgenerationdate,
       TIMESTAMP '2026-01-27 02:00:00' AS load_timestamp, table_name AS source_stem
FROM forms
WHERE table_name NOT IN (SELECT table_name FROM time_texts JOIN times USING (text) WHERE text != '' AND time IS NULL)
