-- Alerts per UTC day, platform and type.
SELECT CAST(event_time AS DATE) AS alert_date, platform, alert_type, COUNT(*) AS alerts
FROM (
    SELECT event_time, platform, 'LOW_STOCK' AS alert_type FROM events
    WHERE event_type = 'stock_update' AND stock_quantity < 10
    UNION ALL
    SELECT event_time, platform, 'HIGH_TICKET' FROM events
    WHERE event_type = 'sale' AND (total > 3000 OR isnan(total))
)
GROUP BY ALL
