-- Stock updates that fall below ten units from at or above ten, or start below ten.
WITH updates AS (
    SELECT DISTINCT platform, product_name, warehouse, event_id, event_time, stock_quantity FROM events
    WHERE event_type = 'stock_update' AND stock_quantity IS NOT NULL AND event_time IS NOT NULL
      AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
),
seq AS (
    SELECT *, lag(stock_quantity) OVER (PARTITION BY platform, product_name, warehouse ORDER BY event_time, event_id) AS previous_quantity
    FROM updates
)
SELECT platform, product_name, warehouse, event_time, event_id, stock_quantity, previous_quantity
FROM seq
WHERE stock_quantity < 10 AND (previous_quantity IS NULL OR previous_quantity >= 10)
