SELECT from_channel, channel AS to_channel, count(*) AS switches,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share, avg(gap_hours) AS mean_gap_hours
FROM ${complaint_steps}
WHERE from_channel IS NOT NULL
GROUP BY 1, 2
