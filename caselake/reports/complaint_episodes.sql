SELECT customer_id, episode_no::INTEGER AS episode_no, min(complaint_date) AS episode_start,
       max(complaint_date) AS episode_end, count(*) AS complaints, count(DISTINCT channel)::INTEGER AS channels,
       arg_min(channel, place) AS first_channel, arg_max(channel, place) AS last_channel
FROM (SELECT *, 1 + count(*) FILTER (gap_hours > 48) OVER (PARTITION BY customer_id ORDER BY place) AS episode_no
      FROM ${complaint_steps})
GROUP BY 1, 2
