WITH complaints AS ${fact_complaints},
stored AS (SELECT * FROM complaints WHERE load_timestamp < TIMESTAMP '2026-01-01')
SELECT * FROM ${merged_fact}
