WITH cells AS (
    SELECT 'raw_call_logs' AS table_name, column_name, value FROM raw_call_logs
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (call_id, customer_id, complaint_category, agent_id,
                                                     resolution_status, source_stem))
    UNION ALL
    SELECT 'raw_webforms', column_name, value FROM raw_webforms
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (request_id, customer_id, complaint_category, agent_id,
                                                     resolution_status, source_stem))
    UNION ALL
    SELECT 'raw_social_media', column_name, value FROM raw_social_media
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (complaint_id, customer_id, complaint_category, agent_id,
                                                     resolution_status, media_channel, source_stem))
    UNION ALL
    SELECT 'raw_customers', column_name, value FROM raw_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, name, gender, email, address, source_stem))
    UNION ALL
    SELECT 'raw_agents', column_name, value FROM raw_agents
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (agent_id, name, state, source_stem))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
       max(length(value))::INTEGER AS max_length, first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS n FROM cells)
GROUP BY ALL
