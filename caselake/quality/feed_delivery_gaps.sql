WITH days AS (
    SELECT 'call' AS channel, call_logs_generation_date::DATE AS day FROM raw_call_logs
    UNION SELECT 'webform', webform_generation_date::DATE FROM raw_webforms
    UNION SELECT 'social', media_complaint_generation_date::DATE FROM raw_social_media
)
SELECT a.channel, a.day + 1 AS gap_start, min(b.day) - 1 AS gap_end, (min(b.day) - a.day - 1)::INTEGER AS gap_days
FROM days a JOIN days b ON b.channel = a.channel AND b.day > a.day
GROUP BY a.channel, a.day
HAVING gap_days > 0
