SELECT coalesce(cells[1], '') AS agent_id, coalesce(cells[2], '') AS name, coalesce(cells[3], '') AS experience,
       coalesce(cells[4], '') AS state, TIMESTAMP '2026-01-27 02:00:00' AS load_timestamp
FROM agent_sheet
WHERE row_no > (SELECT min(row_no) FROM agent_sheet)
