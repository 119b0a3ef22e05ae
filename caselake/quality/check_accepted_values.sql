SELECT channel, resolution_status, count(*) AS n_records
FROM ${fact_complaints}
WHERE resolution_status NOT IN ('Resolved', 'Backlog', 'Blocked', 'In-Progress')
GROUP BY ALL
