-- One archived sale per event id: latest ingest date, then greatest total, then latest event time.
SELECT event_id, event_ts, platform, product_name, quantity, total, customer_id, ingest_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_date DESC, total DESC, event_ts DESC NULLS LAST,
                                    platform DESC NULLS LAST, product_name DESC NULLS LAST,
                                    quantity DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM event_history WHERE event_type = 'sale' AND total IS NOT NULL
)
WHERE rn = 1
