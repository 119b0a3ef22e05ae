WITH RECURSIVE people AS (
    SELECT customer_id, email, date_of_birth, lower(trim(customer_name, ' ')) AS name FROM ${dim_customers}
), links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM people a JOIN people b USING (email) WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (date_of_birth, name) WHERE name != ''
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS person_id, count(*) AS person_size FROM reached GROUP BY customer_id
