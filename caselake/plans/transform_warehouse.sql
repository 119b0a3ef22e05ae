SELECT model, CASE model[:3] WHEN 'stg' THEN 'view' WHEN 'dim' THEN 'table' ELSE 'incremental' END AS materialization,
       coalesce(any_value(n), 0) AS row_count, count(*)::INTEGER AS checks_run,
       (count(*) FILTER (NOT passed))::INTEGER AS checks_failed
FROM ${quality_suite}
LEFT JOIN (SELECT model, count(*) AS n FROM ${checked_values} WHERE column_name = 'channel' GROUP BY ALL) USING (model)
GROUP BY model
