WITH declared (models, column_names, check_name, accepted) AS (VALUES
    (['stg_call_logs', 'stg_webforms', 'stg_social_media'], ['complaint_id', 'customer_id'], 'not_null', NULL),
    (['stg_call_logs', 'stg_agents', 'dim_agents'], ['agent_id'], 'not_null', NULL),
    (['stg_customers', 'dim_customers', 'fact_complaints'], ['customer_id'], 'not_null', NULL),
    (['stg_customers', 'dim_customers'], ['customer_id'], 'unique', NULL),
    (['stg_agents', 'dim_agents'], ['agent_id'], 'unique', NULL),
    (['stg_webforms', 'stg_social_media', 'fact_complaints'], ['complaint_id'], 'unique', NULL),
    (['stg_call_logs', 'fact_complaints'], ['resolution_status'], 'accepted_values',
     ['resolved', 'pending', 'unresolved']),
    (['fact_complaints'], ['channel'], 'accepted_values', ['call', 'webform', 'social']),
    (['stg_call_logs', 'stg_webforms', 'stg_social_media', 'fact_complaints'], ['customer_id', 'agent_id'],
     'relationships', NULL)
)
SELECT * FROM ${check_report}
