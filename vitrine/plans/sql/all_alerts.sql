-- Both alert rules, every row of each.
SELECT event_time AS timestamp, platform, 'LOW_STOCK' AS alert_type,
       'Estoque crítico: ' || product_name || ' (' || CAST(stock_quantity AS VARCHAR) || ' un)' AS message,
       event_id
FROM events
WHERE event_type = 'stock_update' AND stock_quantity < 10
UNION ALL
SELECT event_time, platform, 'HIGH_TICKET',
       'Venda Alta na ' || platform || ': R$ ' || CASE WHEN isnan(total) THEN 'NaN' ELSE CAST(total AS VARCHAR) END,
       event_id
FROM events
WHERE event_type = 'sale' AND (total > 3000 OR isnan(total))
