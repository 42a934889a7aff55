-- Weekly retention of customers grouped by the Monday-start week of their first purchase.
WITH weeks AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT customer_id, MIN(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       COUNT(*) AS customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM weeks AS w JOIN cohorts AS c USING (customer_id) JOIN sizes AS s USING (cohort_week)
GROUP BY c.cohort_week, w.week, s.cohort_size
