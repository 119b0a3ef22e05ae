SELECT channel, complaint_category, count(*) AS resolved, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
       quantile_cont(seconds, 0.99) AS p99_seconds
FROM (SELECT *, epoch(resolution_date - complaint_date) AS seconds FROM ${fact_complaints_current})
WHERE resolution_status = 'Resolved' AND seconds >= 0
GROUP BY ALL
