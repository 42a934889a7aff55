-- Product ids in events that no catalog row carries, with their activity.
SELECT product_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'sale' AND total IS NOT NULL) AS sales,
       MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM events
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY ALL
