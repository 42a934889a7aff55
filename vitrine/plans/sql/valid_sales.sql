-- Sales with a non-null total, repeats kept.
SELECT record_id, event_id, event_time, platform, product_id, product_name, quantity, unit_price, total,
       customer_id, region, payment_method
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL
