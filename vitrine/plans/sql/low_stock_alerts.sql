-- A LOW_STOCK alert for every stock update below ten units.
SELECT event_time AS timestamp, platform, 'LOW_STOCK' AS alert_type,
       'Estoque crítico: ' || product_name || ' (' || CAST(stock_quantity AS VARCHAR) || ' un)' AS message,
       event_id
FROM events
WHERE event_type = 'stock_update' AND stock_quantity < 10
