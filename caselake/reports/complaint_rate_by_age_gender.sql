SELECT if(date_of_birth <= DATE '2026-01-15', year(age(DATE '2026-01-15', date_of_birth)) // 10 * 10, NULL)::INTEGER
           AS age_band,
       gender, count(DISTINCT c.customer_id) AS customers, count(DISTINCT f.customer_id) AS complainers,
       count(complaint_id) AS complaints, complainers / customers AS complainer_share
FROM ${dim_customers} c LEFT JOIN ${fact_complaints_current} f ON f.customer_id = c.customer_id
GROUP BY 1, 2
