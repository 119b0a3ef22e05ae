WITH earlier_records AS (SELECT * FROM raw_customers WHERE load_timestamp < TIMESTAMP '2026-01-01'),
stored AS (WITH raw_customers AS (SELECT * FROM earlier_records) SELECT * FROM ${dim_customers})
SELECT d.*,
       CASE WHEN s.customer_id IS NULL THEN 'inserted'
            WHEN (d.customer_name, d.gender, d.date_of_birth, d.signup_date, d.email, d.address)
                 IS DISTINCT FROM (s.customer_name, s.gender, s.date_of_birth, s.signup_date, s.email, s.address)
            THEN 'changed'
            ELSE 'unchanged' END AS action
FROM ${dim_customers} d
LEFT JOIN stored s ON s.customer_id = d.customer_id
