-- Every value of the columns that some check looks at, with its model and column.
WITH models AS (
    SELECT 'stg_call_logs' AS model, * FROM ${stg_call_logs}
    UNION ALL BY NAME SELECT 'stg_webforms' AS model, * FROM ${stg_webforms}
    UNION ALL BY NAME SELECT 'stg_social_media' AS model, * FROM ${stg_social_media}
    UNION ALL BY NAME SELECT 'fact_complaints' AS model, * FROM ${fact_complaints}
    UNION ALL BY NAME SELECT 'stg_customers' AS model, customer_id FROM ${stg_customers}
    UNION ALL BY NAME SELECT 'dim_customers' AS model, customer_id FROM ${dim_customers}
    UNION ALL BY NAME SELECT 'stg_agents' AS model, agent_id FROM ${stg_agents}
    UNION ALL BY NAME SELECT 'dim_agents' AS model, agent_id FROM ${dim_agents}
)
SELECT model, column_name, value
FROM models
UNPIVOT INCLUDE NULLS (value FOR column_name IN (complaint_id, customer_id, agent_id, resolution_status, channel))
