-- Product pairs viewed in the same session, counted once per session, kept from two sessions up.
WITH sets AS (
    SELECT DISTINCT session_id, product_name FROM events
    WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_name IS NOT NULL
)
SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS sessions
FROM sets AS a JOIN sets AS b ON a.session_id = b.session_id AND a.product_name < b.product_name
GROUP BY ALL
HAVING COUNT(*) >= 2
