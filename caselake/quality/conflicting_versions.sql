WITH records AS (
    SELECT 'stg_customers' AS model, customer_id AS id, load_timestamp, to_json(s) AS record FROM ${stg_customers} s
    UNION ALL SELECT 'stg_agents', agent_id, load_timestamp, to_json(s) FROM ${stg_agents} s
    UNION ALL SELECT 'stg_call_logs', complaint_id, load_timestamp, to_json(s) FROM ${stg_call_logs} s
    UNION ALL SELECT 'stg_webforms', complaint_id, load_timestamp, to_json(s) FROM ${stg_webforms} s
    UNION ALL SELECT 'stg_social_media', complaint_id, load_timestamp, to_json(s) FROM ${stg_social_media} s
), differing AS (
    SELECT model, id, load_timestamp, place, name, count(*) AS n_records
    FROM (SELECT *, unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS place FROM records)
    GROUP BY ALL
    HAVING count(DISTINCT json_extract(record, name)) > 1
)
SELECT model, id, load_timestamp, n_records, string_agg(name, ',' ORDER BY place) AS differing_columns
FROM differing
GROUP BY ALL
