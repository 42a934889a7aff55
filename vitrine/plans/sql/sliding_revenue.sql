-- Revenue per platform over one-minute windows starting every 30 seconds: each sale in two windows.
SELECT platform, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS total_revenue
FROM (
    SELECT platform, time_bucket(INTERVAL 30 SECOND, event_time) - shift AS window_start, total
    FROM events, (VALUES (INTERVAL 0 SECOND), (INTERVAL 30 SECOND)) AS shifts(shift)
    WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
