WITH lags AS (
    SELECT channel, (min(load_timestamp)::DATE - min(complaint_date)::DATE)::INTEGER AS lag_days
    FROM ${fact_complaints}
    GROUP BY channel, complaint_id
)
SELECT channel, lag_days, count(*) AS complaints, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY channel ORDER BY lag_days) AS share FROM lags WHERE lag_days IS NOT NULL)
GROUP BY ALL
