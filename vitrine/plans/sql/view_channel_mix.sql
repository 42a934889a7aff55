-- Product views, distinct sessions and logged-in views per platform, device type and referrer.
SELECT platform, device_type, referrer,
       COUNT(*) AS views, COUNT(DISTINCT session_id) AS sessions, COUNT(customer_id) AS logged_in
FROM events
WHERE event_type = 'product_view'
GROUP BY ALL
