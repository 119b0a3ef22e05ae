SELECT *, (rank() OVER (PARTITION BY state ORDER BY resolved DESC))::INTEGER AS state_rank
FROM (
    SELECT agent_id, agent_name, state, count(complaint_id) AS complaints,
           count(*) FILTER (resolution_status = 'Resolved') AS resolved,
           resolved / nullif(complaints, 0) AS resolution_rate,
           avg(epoch(resolution_date - complaint_date)) FILTER (channel = 'call' AND resolution_date >= complaint_date)
               AS mean_call_seconds
    FROM ${dim_agents} LEFT JOIN ${fact_complaints_current} USING (agent_id)
    GROUP BY 1, 2, 3
)
