-- Each call is cut into its hours; the peak of an hour is reached when one of its pieces begins.
WITH pieces AS (
    SELECT hour_start, greatest(complaint_date, hour_start) AS begins,
           least(resolution_date, hour_start + INTERVAL 1 HOUR) AS ends
    FROM ${fact_complaints_current},
         unnest(range(date_trunc('hour', complaint_date), resolution_date, INTERVAL 1 HOUR)) hours (hour_start)
    WHERE channel = 'call' AND resolution_date > complaint_date
), levels AS (
    SELECT hour_start, seconds, sum(change) OVER (PARTITION BY hour_start ORDER BY instant) AS level
    FROM (SELECT hour_start, begins AS instant, 1 AS change, epoch(ends - begins) AS seconds FROM pieces
          UNION ALL SELECT hour_start, ends, -1, 0 FROM pieces)
)
SELECT hour_start, max(level)::BIGINT AS peak_calls, sum(seconds) AS talk_seconds FROM levels GROUP BY hour_start
