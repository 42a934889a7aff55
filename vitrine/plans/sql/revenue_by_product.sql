-- All-time revenue per product name across platforms; 0.0 when every total is NaN.
SELECT product_name AS product,
       coalesce(CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE), 0.0) AS revenue
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL
