-- The table "stored" after merging into it the rows of "complaints" that lie above its high-water mark.
WITH delta AS (
    SELECT * FROM complaints
    WHERE load_timestamp > (SELECT max(load_timestamp) FROM stored)
       OR (SELECT max(load_timestamp) FROM stored) IS NULL
), winners AS (
    SELECT * FROM delta
    QUALIFY row_number() OVER (
        PARTITION BY complaint_id
        ORDER BY load_timestamp DESC NULLS FIRST, customer_id DESC, agent_id DESC, complaint_category DESC,
                 resolution_status DESC, complaint_date DESC, resolution_date DESC, channel DESC
    ) = 1
)
SELECT * FROM stored ANTI JOIN delta USING (complaint_id)
UNION ALL
SELECT winners.* FROM stored JOIN winners USING (complaint_id)
UNION ALL
SELECT * FROM delta ANTI JOIN stored USING (complaint_id)
