WITH complaints AS ${fact_complaints},
stored AS (SELECT * FROM complaints WHERE load_timestamp < TIMESTAMP '2026-01-01'),
delta AS (
    SELECT * FROM complaints
    WHERE load_timestamp > (SELECT max(load_timestamp) FROM stored) OR NOT EXISTS (SELECT 1 FROM stored)
), counted AS (
    SELECT complaint_id, count(*) AS delta_rows,
           (SELECT count(*) FROM stored s WHERE s.complaint_id = d.complaint_id) AS stored_rows
    FROM delta d
    GROUP BY complaint_id
)
SELECT complaint_id, if(stored_rows = 0, 'insert', 'update') AS action, delta_rows, stored_rows,
       stored_rows > 0 AND delta_rows > 1 AS ambiguous,
       complaint_id IN (SELECT complaint_id FROM stored s JOIN delta d USING (complaint_id)
                        WHERE s.channel != d.channel) AS cross_channel
FROM counted
