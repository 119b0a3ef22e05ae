WITH fact AS ${fact_complaints_current}
SELECT f.channel, f.complaint_id, customer_id, complaint_category, f.complaint_date, count(*) AS earlier_complaints,
       max(e.complaint_date) AS previous_date
FROM fact f JOIN fact e USING (customer_id, complaint_category)
WHERE e.complaint_date < f.complaint_date AND e.complaint_date >= f.complaint_date - INTERVAL 168 HOUR
GROUP BY ALL
