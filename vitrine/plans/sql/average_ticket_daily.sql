-- Sales, revenue, average and largest ticket per platform per UTC day.
SELECT platform, CAST(event_time AS DATE) AS sale_date, COUNT(*) AS sales,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) / COUNT(*) AS avg_ticket,
       MAX(total) AS max_ticket
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(total)
GROUP BY ALL
