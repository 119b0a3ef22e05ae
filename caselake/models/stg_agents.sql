SELECT agent_id, name AS agent_name, experience AS experience_type, state, load_timestamp
FROM raw_agents
WHERE agent_id IS NOT NULL
