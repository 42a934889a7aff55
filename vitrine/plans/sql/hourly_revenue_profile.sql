-- Sales and revenue by platform, ISO weekday and hour at UTC-3.
SELECT platform,
       CAST(isodow(CAST(event_time AS TIMESTAMP) - INTERVAL 3 HOUR) AS INTEGER) AS weekday,
       CAST(hour(CAST(event_time AS TIMESTAMP) - INTERVAL 3 HOUR) AS INTEGER) AS hour,
       COUNT(*) AS sales,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
