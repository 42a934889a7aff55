-- Sales, units, revenue and revenue share per platform and payment method.
SELECT platform, payment_method, sales, units, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY platform) <> 0
            THEN revenue / SUM(revenue) OVER (PARTITION BY platform) END AS share
FROM (
    SELECT platform, payment_method, COUNT(*) AS sales, SUM(quantity) AS units,
           CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS revenue
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL
    GROUP BY ALL
)
