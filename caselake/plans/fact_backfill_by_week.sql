-- An id is inserted in its first week, and its rows of that week are the ones that every later week updates.
WITH weekly AS (
    SELECT complaint_id, date_trunc('week', load_timestamp)::DATE AS week_start, count(*) AS n,
           max(load_timestamp) AS newest
    FROM ${fact_complaints}
    WHERE load_timestamp IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER w = 1 AS is_first, first(n) OVER w AS stored
    FROM weekly
    WINDOW w AS (PARTITION BY complaint_id ORDER BY week_start)
)
SELECT week_start, sum(n)::BIGINT AS delta_rows, sum(if(is_first, 0, stored))::BIGINT AS rows_updated,
       sum(if(is_first, n, 0))::BIGINT AS rows_inserted,
       (sum(sum(if(is_first, n, 0))) OVER (ORDER BY week_start))::BIGINT AS fact_rows, max(newest) AS mark
FROM placed
GROUP BY week_start
