WITH declared (models, column_names, check_name, accepted) AS (VALUES
    (['stg_call_logs', 'stg_webforms', 'stg_social_media', 'fact_complaints'], ['complaint_id', 'customer_id'],
     'not_null', NULL),
    (['stg_call_logs', 'stg_agents', 'dim_agents'], ['agent_id'], 'not_null', NULL),
    (['stg_customers', 'dim_customers'], ['customer_id'], 'not_null', NULL),
    (['dim_customers'], ['customer_id'], 'unique', NULL),
    (['dim_agents'], ['agent_id'], 'unique', NULL),
    (['stg_call_logs'], ['resolution_status'], 'accepted_values', ['Resolved', 'Backlog', 'Blocked', 'In-Progress']),
    (['fact_complaints'], ['channel'], 'accepted_values', ['call', 'webform', 'social']),
    (['fact_complaints'], ['customer_id'], 'relationships', NULL)
)
SELECT * FROM ${check_report}
