-- Sales and revenue per customer region per UTC day.
SELECT CAST(event_time AS DATE) AS sale_date, region, COUNT(*) AS sales,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
