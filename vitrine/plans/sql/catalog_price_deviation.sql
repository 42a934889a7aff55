-- Sales whose unit price strays more than 20% from the platform's current list price.
WITH current AS (
    SELECT product_id, platform, list_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, platform ORDER BY listed_at DESC, sku_id DESC) AS rn
        FROM product_catalog
    ) WHERE rn = 1
)
SELECT s.record_id, s.event_id, s.platform, s.product_id, s.unit_price, c.list_price,
       s.unit_price / c.list_price - 1 AS deviation
FROM events AS s JOIN current AS c ON s.product_id = c.product_id AND s.platform = c.platform
WHERE s.event_type = 'sale' AND s.total IS NOT NULL AND s.unit_price IS NOT NULL
  AND c.list_price <> 0 AND abs(s.unit_price / c.list_price - 1) > 0.2
