-- Revenue per UTC day and platform from the one-minute windows.
SELECT CAST(window_start AS DATE) AS sale_date, platform,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
FROM (
    SELECT platform, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS total_revenue
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
