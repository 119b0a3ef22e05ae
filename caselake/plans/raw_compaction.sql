SELECT DISTINCT *
FROM raw_call_logs
QUALIFY rank() OVER (PARTITION BY source_stem ORDER BY load_timestamp DESC NULLS FIRST) = 1
