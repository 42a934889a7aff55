-- The three best-selling products by revenue per platform per UTC day.
SELECT platform, sale_date, CAST(rank AS INTEGER) AS rank, product_name, revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, sale_date ORDER BY revenue DESC, product_name) AS rank
    FROM (
        SELECT platform, CAST(event_time AS DATE) AS sale_date, product_name,
               coalesce(CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE), 0.0) AS revenue
        FROM events
        WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
          AND platform IS NOT NULL AND product_name IS NOT NULL
        GROUP BY ALL
    )
)
WHERE rank <= 3
