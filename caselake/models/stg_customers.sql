SELECT customer_id, name AS customer_name, gender, date_of_birth, signup_date, lower(email) AS email, address,
       load_timestamp
FROM raw_customers
WHERE customer_id IS NOT NULL
