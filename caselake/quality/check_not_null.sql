WITH fact AS ${fact_complaints}
SELECT channel, complaint_id, 'customer_id' AS column_name, complaint_date, load_timestamp
FROM fact WHERE customer_id IS NULL
UNION ALL
SELECT channel, complaint_id, 'agent_id', complaint_date, load_timestamp
FROM fact WHERE agent_id IS NULL AND channel = 'call'
