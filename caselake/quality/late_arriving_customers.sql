SELECT f.customer_id, if(c.customer_id IS NULL, 'never', 'late') AS arrival,
       min(load_timestamp) AS first_complaint_load, first_customer_load,
       count(*) FILTER (c.customer_id IS NULL OR load_timestamp < first_customer_load) AS early_rows
FROM ${fact_complaints} f
LEFT JOIN (SELECT customer_id, min(load_timestamp) AS first_customer_load FROM raw_customers GROUP BY ALL) c
       ON c.customer_id = f.customer_id
WHERE f.customer_id IS NOT NULL AND load_timestamp IS NOT NULL
GROUP BY f.customer_id, c.customer_id, first_customer_load
HAVING c.customer_id IS NULL OR first_customer_load > first_complaint_load
