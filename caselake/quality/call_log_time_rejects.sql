WITH time_texts AS (
    SELECT file_key, line_no, column_name, fields[list_position(names, column_name)] AS text,
           fields[list_position(names, 'callid')] AS callid
    FROM ${csv_records}, unnest(['call_start_time', 'call_end_time', 'calllogsgenerationdate']) times (column_name)
    WHERE file_key LIKE 'call logs/%.csv' AND NOT is_header
)
SELECT file_key, line_no, column_name, text AS raw_text, callid
FROM time_texts JOIN ${parsed_times} USING (text)
WHERE time IS NULL
