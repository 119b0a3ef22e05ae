WITH daily AS (
    SELECT complaint_date::DATE AS complaint_day, channel, complaint_category, count(*) AS complaints,
           count(*) FILTER (resolution_status = 'Resolved') AS resolved, count(DISTINCT customer_id) AS customers
    FROM ${fact_complaints_current}
    WHERE complaint_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT sum(complaints)::BIGINT FROM daily e
           WHERE e.channel = d.channel AND e.complaint_category IS NOT DISTINCT FROM d.complaint_category
             AND e.complaint_day BETWEEN d.complaint_day - 6 AND d.complaint_day) AS complaints_7d
FROM daily d
