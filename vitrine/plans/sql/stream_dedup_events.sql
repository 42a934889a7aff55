-- Events without redelivered copies: per event id the earliest broker time, then smallest record id.
SELECT record_id, event_id, event_time, platform, event_type, total
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, record_id) AS copy_number
    FROM events
)
WHERE event_id IS NULL OR copy_number = 1
