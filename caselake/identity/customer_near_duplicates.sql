-- DuckDB counts edits in bytes, so each pair's characters are first mapped to one byte each.
WITH people AS (
    SELECT customer_id, date_of_birth, string_split(lower(trim(customer_name, ' ')), '') AS letters
    FROM ${dim_customers}
    WHERE trim(customer_name, ' ') != ''
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.date_of_birth,
           a.letters AS first, b.letters AS second, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b, date_of_birth,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN first], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN second], ''))::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2
