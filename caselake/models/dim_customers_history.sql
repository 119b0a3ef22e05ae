WITH loads AS (
    SELECT *, to_json((customer_name, gender, date_of_birth, signup_date, email, address))::VARCHAR AS details
    FROM (SELECT * REPLACE (trim(email, ' ') AS email) FROM ${stg_customers} WHERE load_timestamp IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, load_timestamp
        ORDER BY customer_name DESC, gender DESC, date_of_birth DESC, signup_date DESC, email DESC, address DESC
    ) = 1
), openers AS (
    SELECT * FROM loads
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY load_timestamp)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, customer_name, gender, date_of_birth,
       signup_date, email, address, load_timestamp AS valid_from, lead(load_timestamp) OVER w AS valid_to,
       lead(load_timestamp) OVER w IS NULL AS is_current
FROM openers
WINDOW w AS (PARTITION BY customer_id ORDER BY load_timestamp)
