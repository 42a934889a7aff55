-- Per-minute revenue per platform from its first to its last minute, empty minutes as 0.0.
WITH windows AS (
    SELECT platform, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, COUNT(*) AS sales,
           CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT platform, unnest(generate_series(MIN(window_start), MAX(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM windows GROUP BY platform
)
SELECT g.platform, g.window_start,
       CASE WHEN w.sales IS NULL THEN 0.0 ELSE w.revenue END AS revenue,
       coalesce(w.sales, 0) AS sales
FROM grid AS g LEFT JOIN windows AS w ON g.platform = w.platform AND g.window_start = w.window_start
