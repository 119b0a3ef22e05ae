SELECT coalesce(nullif(lower(trim(media_channel, ' ')), ''), 'unknown') AS network,
       date_trunc('week', request_date)::DATE AS week_start, count(DISTINCT complaint_id) AS complaints,
       count(DISTINCT complaint_id) FILTER (resolution_status = 'Resolved') AS resolved,
       resolved / complaints AS resolution_rate
FROM raw_social_media
WHERE complaint_id IS NOT NULL AND request_date IS NOT NULL
GROUP BY 1, 2
