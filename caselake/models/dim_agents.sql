SELECT * RENAME (load_timestamp AS last_load_ts)
FROM ${stg_agents}
QUALIFY row_number() OVER (
    PARTITION BY agent_id
    ORDER BY load_timestamp DESC NULLS FIRST, agent_name DESC, experience_type DESC, state DESC
) = 1
