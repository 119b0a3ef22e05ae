-- Each complaint with its place among those of its customer, and the channel of and time since the one before.
SELECT *, row_number() OVER w AS place, lag(channel) OVER w AS from_channel,
       epoch(complaint_date - lag(complaint_date) OVER w) / 3600 AS gap_hours
FROM ${fact_complaints_current}
WHERE customer_id IS NOT NULL AND complaint_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY complaint_date, channel, complaint_id)
