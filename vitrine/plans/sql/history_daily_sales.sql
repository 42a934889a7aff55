-- Daily sales and revenue per platform of the merged archive.
SELECT CAST(event_ts AS DATE) AS sale_date, platform, COUNT(*) AS sales,
       CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_date DESC, total DESC, event_ts DESC NULLS LAST,
                                    platform DESC NULLS LAST, product_name DESC NULLS LAST,
                                    quantity DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM event_history WHERE event_type = 'sale' AND total IS NOT NULL
)
WHERE rn = 1 AND event_ts IS NOT NULL
GROUP BY ALL
