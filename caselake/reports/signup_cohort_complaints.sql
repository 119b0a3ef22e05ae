WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ${dim_customers}
    WHERE signup_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, complaint_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS complainers, count(*) AS complaints, complainers / cohort_size AS complainer_share
FROM members JOIN ${fact_complaints_current} USING (customer_id)
WHERE complaint_date IS NOT NULL
GROUP BY 1, 2, 3
