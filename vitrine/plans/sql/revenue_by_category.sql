-- Revenue per catalog category, a product's category being its smallest non-null one.
SELECT coalesce(c.category, 'unknown') AS category, COUNT(*) AS sales,
       coalesce(CAST(SUM(CASE WHEN isfinite(s.total) THEN CAST(s.total AS DECIMAL(18, 2)) END) AS DOUBLE), 0.0) AS revenue
FROM events AS s
LEFT JOIN (SELECT product_id, MIN(category) AS category FROM product_catalog WHERE category IS NOT NULL GROUP BY ALL) AS c
    ON s.product_id = c.product_id
WHERE s.event_type = 'sale' AND s.total IS NOT NULL
GROUP BY ALL
