SELECT complaint_id, count(*) AS n_records, count(DISTINCT channel) AS n_channels,
       count(DISTINCT customer_id) AS n_customers
FROM ${fact_complaints}
GROUP BY complaint_id
HAVING count(*) > 1
