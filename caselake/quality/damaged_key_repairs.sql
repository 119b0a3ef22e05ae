WITH keys AS (
    SELECT model, column_name, value, count(*) AS n_records,
           if(regexp_full_match(trim(value, ' '), '\d+(\.0+)?'), value::HUGEINT::VARCHAR, lower(trim(value, ' ')))
               AS bare
    FROM ${checked_values}
    WHERE column_name IN ('customer_id', 'agent_id')
    GROUP BY ALL
)
SELECT column_name, child.value AS missing_key, min(parent.value) AS repaired_key, child.n_records
FROM keys child JOIN keys parent USING (column_name, bare)
WHERE child.model = 'fact_complaints' AND parent.model LIKE 'dim%'
GROUP BY ALL
HAVING count(*) = 1 AND missing_key != repaired_key
