-- Sales of products whose current listing on that platform is no longer active.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, platform ORDER BY listed_at DESC, sku_id DESC) AS rn
        FROM product_catalog
    ) WHERE rn = 1
)
SELECT s.record_id, s.event_id, s.platform, s.product_id, c.sku_id, s.total
FROM events AS s JOIN current AS c ON s.product_id = c.product_id AND s.platform = c.platform
WHERE s.event_type = 'sale' AND s.total IS NOT NULL AND NOT c.is_active
