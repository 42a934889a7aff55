-- Daily revenue per platform with its running total since the platform's first sale day.
SELECT platform, sale_date, revenue,
       coalesce(CAST(SUM(CAST(revenue AS DECIMAL(28, 2))) OVER (PARTITION BY platform ORDER BY sale_date) AS DOUBLE), 0.0) AS running_revenue
FROM (
    SELECT platform, CAST(event_time AS DATE) AS sale_date,
           CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
)
