SELECT customer_id, count(*) FILTER (channel = 'call') AS calls, count(*) FILTER (channel = 'webform') AS webforms,
       count(*) FILTER (channel = 'social') AS social_posts,
       count(*) FILTER (resolution_status IN ('Backlog', 'Blocked', 'In-Progress')) AS open_complaints,
       min(complaint_date) AS first_complaint, max(complaint_date) AS last_complaint,
       first(complaint_category ORDER BY n DESC, complaint_category) AS top_category
FROM ${dim_customers}
LEFT JOIN (SELECT *, count(complaint_category) OVER (PARTITION BY customer_id, complaint_category) AS n
           FROM ${fact_complaints_current}) USING (customer_id)
GROUP BY customer_id
