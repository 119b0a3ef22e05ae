SELECT channel, outcome, count(*) AS n_records
FROM (
    SELECT channel,
           CASE WHEN customer_id IS NULL THEN 'null_customer'
                WHEN customer_id NOT IN (SELECT customer_id FROM ${stg_customers}) THEN 'unknown_customer'
                WHEN channel != 'call' THEN 'published'
                WHEN agent_id IS NULL THEN 'null_agent'
                WHEN resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress') THEN 'bad_status'
                ELSE 'published' END AS outcome
    FROM ${fact_complaints}
)
GROUP BY ALL
