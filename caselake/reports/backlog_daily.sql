WITH dated AS (SELECT * FROM ${fact_complaints_current} WHERE complaint_date IS NOT NULL),
moves AS (
    SELECT channel, complaint_date::DATE AS backlog_day, 1 AS change FROM dated
    UNION ALL
    SELECT channel, if(resolution_date > complaint_date, resolution_date, complaint_date)::DATE, -1
    FROM dated WHERE resolution_status = 'Resolved'
)
SELECT channel, backlog_day, count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
       (sum(sum(change)) OVER (PARTITION BY channel ORDER BY backlog_day))::BIGINT AS open_at_end
FROM moves
GROUP BY channel, backlog_day
