WITH in_fact AS (
    SELECT * FROM ${fact_complaints_incremental}
    QUALIFY row_number() OVER (
        PARTITION BY channel, complaint_id
        ORDER BY load_timestamp DESC NULLS FIRST, customer_id DESC, agent_id DESC, complaint_category DESC,
                 resolution_status DESC, complaint_date DESC, resolution_date DESC
    ) = 1
)
SELECT channel, complaint_id,
       CASE WHEN f.channel IS NOT NULL THEN 'stale'
            WHEN complaint_id IN (SELECT complaint_id FROM in_fact) THEN 'overwritten'
            ELSE 'missing' END AS drift,
       r.resolution_status, f.resolution_status AS status_in_fact, r.load_timestamp
FROM (${fact_complaints_current} EXCEPT SELECT * FROM in_fact) r
LEFT JOIN in_fact f USING (channel, complaint_id)
