SELECT grouping(channel, complaint_category, resolution_status)::INTEGER AS rolled_up, channel, complaint_category,
       resolution_status, count(*) AS complaints, count(DISTINCT customer_id) AS customers
FROM ${fact_complaints_current}
GROUP BY CUBE (channel, complaint_category, resolution_status)
HAVING count(*) > 0
