-- Daily counts of corrupt, unknown-type, untimed, late and repeated records by broker day.
SELECT CAST(broker_ts AS DATE) AS day,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE is_corrupt) AS corrupt,
       COUNT(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('sale', 'stock_update', 'product_view')) AS unknown_type,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS no_time,
       COUNT(*) FILTER (WHERE event_time IS NOT NULL AND epoch_us(broker_ts) - epoch_us(event_time) > 300000000) AS late,
       COUNT(*) FILTER (WHERE copy_number > 1) AS repeated
FROM (
    SELECT *, CASE WHEN payload IS NOT NULL
                   THEN row_number() OVER (PARTITION BY payload ORDER BY broker_ts, record_id) END AS copy_number
    FROM events
)
GROUP BY ALL
