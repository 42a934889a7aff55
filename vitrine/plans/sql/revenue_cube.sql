-- Revenue over every subset of platform, region and payment method; level masks rolled-up columns.
SELECT platform, region, payment_method,
       CAST(GROUPING(platform, region, payment_method) AS INTEGER) AS level,
       COUNT(*) AS sales,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
FROM events
WHERE event_type = 'sale' AND total IS NOT NULL
GROUP BY CUBE (platform, region, payment_method)
