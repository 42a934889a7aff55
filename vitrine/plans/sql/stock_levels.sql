-- Latest stock level per platform, product name and warehouse: latest time, then greatest event_id.
SELECT platform, product_name, warehouse, stock_quantity, event_time AS updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY platform, product_name, warehouse
        ORDER BY event_time DESC, event_id DESC, stock_quantity DESC) AS rn
    FROM events
    WHERE event_type = 'stock_update' AND stock_quantity IS NOT NULL AND event_time IS NOT NULL
      AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
)
WHERE rn = 1
