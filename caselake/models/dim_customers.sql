SELECT * RENAME (load_timestamp AS last_load_ts)
FROM (SELECT * REPLACE (trim(email, ' ') AS email) FROM ${stg_customers})
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY load_timestamp DESC NULLS FIRST, customer_name DESC, gender DESC, date_of_birth DESC,
             signup_date DESC, email DESC, address DESC
) = 1
