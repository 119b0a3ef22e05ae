WITH loads AS (
    SELECT channel, complaint_id, load_timestamp, max(resolution_status) AS status
    FROM ${fact_complaints}
    WHERE load_timestamp IS NOT NULL AND resolution_status IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT channel, complaint_id, status, min(load_timestamp) AS since
    FROM (SELECT *, row_number() OVER (PARTITION BY channel, complaint_id ORDER BY load_timestamp)
                    - row_number() OVER (PARTITION BY channel, complaint_id, status ORDER BY load_timestamp) AS run
          FROM loads)
    GROUP BY channel, complaint_id, status, run
), moves AS (
    SELECT channel, status AS from_status, lead(status) OVER w AS to_status, epoch(lead(since) OVER w - since) AS wait
    FROM runs
    WINDOW w AS (PARTITION BY channel, complaint_id ORDER BY since)
)
SELECT channel, from_status, to_status, count(*) AS transitions, avg(wait) / 3600 AS mean_wait_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
