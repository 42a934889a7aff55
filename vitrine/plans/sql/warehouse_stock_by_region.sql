-- Units, items, out-of-stock and low-stock counts per warehouse region and platform.
SELECT w.region, l.platform, SUM(l.stock_quantity) AS units, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE l.stock_quantity = 0) AS out_of_stock,
       COUNT(*) FILTER (WHERE l.stock_quantity < 10) AS low_stock
FROM (
    SELECT platform, product_name, warehouse, stock_quantity,
           row_number() OVER (PARTITION BY platform, product_name, warehouse
                              ORDER BY event_time DESC, event_id DESC, stock_quantity DESC) AS rn
    FROM events
    WHERE event_type = 'stock_update' AND stock_quantity IS NOT NULL AND event_time IS NOT NULL
      AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
) AS l
LEFT JOIN warehouse_sites AS w ON l.warehouse = w.warehouse
WHERE l.rn = 1
GROUP BY ALL
