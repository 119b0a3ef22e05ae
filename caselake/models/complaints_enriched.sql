SELECT f.*, c.customer_id IS NOT NULL AS customer_known, customer_name, gender, date_of_birth, signup_date,
       a.agent_id IS NOT NULL AS agent_known, agent_name, experience_type, state AS agent_state
FROM ${fact_complaints} f
LEFT JOIN ${dim_customers} c ON c.customer_id = f.customer_id
LEFT JOIN ${dim_agents} a ON a.agent_id = f.agent_id
