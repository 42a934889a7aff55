-- Revenue per platform per whole UTC minute, totals taken to cents, NaN adding nothing.
SELECT platform,
       time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS total_revenue
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
