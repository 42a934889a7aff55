-- The latest listing per product and platform: latest listed_at, then greatest sku_id.
SELECT sku_id, product_id, platform, product_name, category, list_price, currency, is_active, listed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, platform ORDER BY listed_at DESC, sku_id DESC) AS rn
    FROM product_catalog
)
WHERE rn = 1
