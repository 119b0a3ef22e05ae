-- The CSV source files' records as lists of fields, each with the cleaned column names of its file.
WITH records AS (
    SELECT file_key, line_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || rtrim(content, chr(13)), ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM source_lines
    WHERE file_key ILIKE '%.csv' AND (starts_with(file_key, 'call logs/') OR starts_with(file_key, 'customers/'))
), headers AS (
    SELECT file_key, min(line_no) AS header_line,
           [replace(lower(field), ' ', '') FOR field IN arg_min(fields, line_no)] AS lowered
    FROM records
    GROUP BY file_key
)
SELECT file_key, line_no, line_no = header_line AS is_header,
       [if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, field) FOR field IN fields] AS fields,
       [CASE WHEN starts_with(file_key, 'call logs/') THEN replace(name, ':', '')
             WHEN name = 'customerid' THEN 'customer_id' ELSE name END FOR name IN lowered] AS names
FROM records JOIN headers USING (file_key)
