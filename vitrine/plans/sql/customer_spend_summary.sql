-- Orders, revenue, first and last purchase and distinct platforms per customer.
SELECT customer_id,
       COUNT(*) AS orders,
       coalesce(CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE), 0.0) AS revenue,
       MIN(event_time) AS first_purchase,
       MAX(event_time) AS last_purchase,
       COUNT(DISTINCT platform) AS platforms
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
