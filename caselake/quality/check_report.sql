-- The report for the table "declared" of (models, column names, check name, accepted values).
WITH counted AS (SELECT *, count(*) AS n FROM ${checked_values} GROUP BY ALL),
checks AS (
    SELECT model, column_name, check_name, accepted
    FROM declared, unnest(models) m (model), unnest(column_names) c (column_name)
)
SELECT k.model, k.column_name, check_name,
       coalesce(sum(CASE WHEN check_name = 'not_null' AND v.value IS NULL THEN v.n
                         WHEN v.value IS NULL THEN 0
                         WHEN check_name = 'unique' AND v.n > 1 THEN 1
                         WHEN check_name = 'accepted_values' AND NOT list_contains(accepted, v.value) THEN 1
                         WHEN check_name = 'relationships' AND parent.value IS NULL THEN v.n
                    END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM checks k
LEFT JOIN counted v ON v.model = k.model AND v.column_name = k.column_name
LEFT JOIN (SELECT * FROM counted WHERE model LIKE 'dim%') parent
       ON parent.column_name = v.column_name AND parent.value = v.value
GROUP BY 1, 2, 3
