-- Closed windows holding dropped late sales: batch revenue, streamed revenue, late count and lost revenue.
WITH sales AS (
    SELECT * FROM events WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
),
hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS batch_hour,
           MAX(event_time) FILTER (WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL) AS m
    FROM events GROUP BY ALL
),
marks AS (
    SELECT batch_hour, MAX(m) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 2 MINUTE AS watermark
    FROM hours
),
judged AS (
    SELECT s.*, coalesce(time_bucket(INTERVAL 1 MINUTE, s.event_time) + INTERVAL 1 MINUTE <= m.watermark, false) AS dropped
    FROM sales AS s JOIN marks AS m ON time_bucket(INTERVAL 1 HOUR, s.broker_ts) = m.batch_hour
)
SELECT platform, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS batch_revenue,
       CAST(SUM(CASE WHEN NOT dropped AND isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS streamed_revenue,
       COUNT(*) FILTER (WHERE dropped) AS late_sales,
       CAST(SUM(CASE WHEN dropped AND isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS lost_revenue
FROM judged
GROUP BY ALL
HAVING COUNT(*) FILTER (WHERE dropped) > 0
   AND time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE <= (SELECT MAX(event_time) FROM sales) - INTERVAL 2 MINUTE
