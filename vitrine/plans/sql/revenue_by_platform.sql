-- All-time revenue per non-null platform over timed valid sales.
SELECT platform,
       coalesce(CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE), 0.0) AS revenue
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL AND platform IS NOT NULL
GROUP BY ALL
ORDER BY platform
