WITH fact AS ${fact_complaints}
SELECT channel, complaint_id, 'customer_id' AS column_name, customer_id AS missing_key, load_timestamp
FROM fact ANTI JOIN raw_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT channel, complaint_id, 'agent_id', agent_id, load_timestamp
FROM fact ANTI JOIN raw_agents USING (agent_id) WHERE agent_id IS NOT NULL
