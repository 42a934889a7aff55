-- Versions of stock levels: a new version whenever the level differs from the previous update.
WITH updates AS (
    SELECT DISTINCT platform, product_name, warehouse, event_id, event_time, stock_quantity FROM events
    WHERE event_type = 'stock_update' AND stock_quantity IS NOT NULL AND event_time IS NOT NULL
      AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
),
starts AS (
    SELECT * FROM (
        SELECT *, lag(stock_quantity) OVER (PARTITION BY platform, product_name, warehouse ORDER BY event_time, event_id) AS prev
        FROM updates
    ) WHERE prev IS NULL OR prev <> stock_quantity
)
SELECT platform, product_name, warehouse, event_id, stock_quantity, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to, lead(event_time) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY platform, product_name, warehouse ORDER BY event_time, event_id)
