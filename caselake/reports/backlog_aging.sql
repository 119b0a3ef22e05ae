SELECT agent_id, resolution_status, count(*) FILTER (age <= 1) AS age_0_1,
       count(*) FILTER (age BETWEEN 2 AND 7) AS age_2_7, count(*) FILTER (age BETWEEN 8 AND 30) AS age_8_30,
       count(*) FILTER (age > 30) AS age_over_30, min(complaint_date) AS oldest_complaint
FROM (SELECT *, date_sub('day', complaint_date, TIMESTAMP '2026-01-15 12:00:00') AS age FROM ${fact_complaints_current})
WHERE resolution_status IN ('Backlog', 'Blocked', 'In-Progress') AND complaint_date <= TIMESTAMP '2026-01-15 12:00:00'
GROUP BY ALL
