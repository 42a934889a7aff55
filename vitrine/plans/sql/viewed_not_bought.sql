-- Products viewed in the seven days up to the latest view and not bought since the first of these views.
WITH known AS (
    SELECT * FROM events WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND event_time IS NOT NULL
),
recent AS (
    SELECT customer_id, product_name, MIN(event_time) AS first_view, MAX(event_time) AS last_view,
           COUNT(DISTINCT event_id) + COUNT(*) FILTER (WHERE event_id IS NULL) AS views
    FROM known
    WHERE event_type = 'product_view'
      AND event_time > (SELECT MAX(event_time) FROM known WHERE event_type = 'product_view') - INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT customer_id, product_name, views, last_view
FROM recent
WHERE NOT EXISTS (
    SELECT 1 FROM known AS sale
    WHERE sale.event_type = 'sale' AND sale.total IS NOT NULL AND sale.customer_id = recent.customer_id
      AND sale.product_name = recent.product_name AND sale.event_time >= recent.first_view
)
