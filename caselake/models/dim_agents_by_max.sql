SELECT agent_id, max(COLUMNS(* EXCLUDE (agent_id)))
FROM (SELECT * RENAME (load_timestamp AS last_load_ts) FROM ${stg_agents})
GROUP BY agent_id
