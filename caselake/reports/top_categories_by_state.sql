SELECT state, week_start,
       (row_number() OVER (PARTITION BY state, week_start ORDER BY complaints DESC, complaint_category))::INTEGER
           AS category_rank,
       complaint_category, complaints, complaints / sum(complaints) OVER (PARTITION BY state, week_start) AS share
FROM (
    SELECT state, date_trunc('week', complaint_date)::DATE AS week_start, complaint_category, count(*) AS complaints
    FROM ${fact_complaints_current} JOIN ${dim_agents} USING (agent_id)
    WHERE state IS NOT NULL AND complaint_date IS NOT NULL AND complaint_category IS NOT NULL
    GROUP BY ALL
)
QUALIFY category_rank <= 3
