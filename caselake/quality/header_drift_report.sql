WITH headers AS (
    SELECT file_key, names,
           if(starts_with(file_key, 'customers/'),
              ['customer_id', 'name', 'gender', 'dateofbirth', 'signup_date', 'email', 'address'],
              ['callid', 'customerid', 'agentid', 'complaint_category', 'resolutionstatus', 'call_start_time',
               'call_end_time', 'calllogsgenerationdate']) AS expected
    FROM ${csv_records}
    WHERE is_header
)
SELECT DISTINCT file_key, column_name, if(list_contains(names, column_name), 'extra', 'missing') AS drift
FROM headers, unnest(names || expected) mentioned (column_name)
WHERE list_contains(names, column_name) != list_contains(expected, column_name)
