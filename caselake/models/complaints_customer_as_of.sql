SELECT channel, complaint_id, f.customer_id, complaint_date, email, address, valid_from
FROM ${fact_complaints_current} f
LEFT JOIN ${dim_customers_history} h
       ON h.customer_id = f.customer_id
      AND valid_from <= complaint_date AND complaint_date < coalesce(valid_to, 'infinity')
