-- Minutes whose revenue exceeds the previous 60 minutes' mean by more than three population sd.
WITH windows AS (
    SELECT platform, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT platform, unnest(generate_series(MIN(window_start), MAX(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM windows GROUP BY platform
),
filled AS (
    SELECT g.platform, g.window_start, coalesce(w.revenue, 0.0) AS revenue
    FROM grid AS g LEFT JOIN windows AS w ON g.platform = w.platform AND g.window_start = w.window_start
),
stats AS (
    SELECT *, COUNT(*) OVER h AS n, AVG(revenue) OVER h AS baseline_mean, STDDEV_POP(revenue) OVER h AS baseline_sd
    FROM filled
    WINDOW h AS (PARTITION BY platform ORDER BY window_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT platform, window_start, revenue, baseline_mean, baseline_sd
FROM stats
WHERE n = 60 AND baseline_sd > 0 AND revenue > baseline_mean + 3 * baseline_sd
