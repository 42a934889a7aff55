-- A HIGH_TICKET alert for every sale above 3000; NaN exceeds every number.
SELECT event_time AS timestamp, platform, 'HIGH_TICKET' AS alert_type,
       'Venda Alta na ' || platform || ': R$ ' || CASE WHEN isnan(total) THEN 'NaN' ELSE CAST(total AS VARCHAR) END AS message,
       event_id
FROM events
WHERE event_type = 'sale' AND (total > 3000 OR isnan(total))
