WITH daily AS (
    SELECT complaint_category, complaint_date::DATE AS complaint_day, count(*) AS complaints,
           count(DISTINCT customer_id) AS customers
    FROM ${fact_complaints_current}
    WHERE complaint_date IS NOT NULL AND complaint_category IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT complaint_category, complaint_day, complaints,
           (SELECT coalesce(sum(complaints), 0) / 7 FROM daily e
            WHERE e.complaint_category = d.complaint_category
              AND e.complaint_day BETWEEN d.complaint_day - 7 AND d.complaint_day - 1) AS baseline,
           customers
    FROM daily d
)
SELECT * FROM compared
WHERE complaints >= 10 AND complaints >= 2 * baseline AND complaint_day >= (SELECT min(complaint_day) + 7 FROM daily)
