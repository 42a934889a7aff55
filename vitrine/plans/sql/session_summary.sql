-- Every browsing session (30-minute gap) with its span, views, products, customer and origin.
WITH views AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY record_id) AS copy_number
        FROM events
        WHERE event_type = 'product_view' AND session_id IS NOT NULL AND event_time IS NOT NULL
    ) WHERE event_id IS NULL OR copy_number = 1
),
marked AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM views
    WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY session_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
)
SELECT session_id, MIN(event_time) AS first_view, MAX(event_time) AS last_view, COUNT(*) AS views,
       COUNT(DISTINCT product_name) AS products,
       arg_min(customer_id, (event_time, event_id)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       arg_min(platform, (event_time, event_id)) AS platform,
       arg_min(device_type, (event_time, event_id)) AS device_type
FROM numbered
GROUP BY session_id, n
