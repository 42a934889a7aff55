-- Days of stock cover per platform and product at the last seven days' unit rate.
WITH levels AS (
    SELECT platform, product_name, stock_quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY platform, product_name, warehouse
                                     ORDER BY event_time DESC, event_id DESC, stock_quantity DESC) AS rn
        FROM events
        WHERE event_type = 'stock_update' AND stock_quantity IS NOT NULL AND event_time IS NOT NULL
          AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
    ) WHERE rn = 1
),
sales AS (
    SELECT * FROM events WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
),
recent AS (
    SELECT platform, product_name, SUM(quantity) AS units FROM sales
    WHERE quantity IS NOT NULL
      AND event_time > (SELECT MAX(event_time) FROM sales) - INTERVAL 7 DAY
      AND event_time <= (SELECT MAX(event_time) FROM sales)
    GROUP BY ALL
),
on_hand AS (
    SELECT platform, product_name, SUM(stock_quantity) AS on_hand FROM levels GROUP BY ALL
)
SELECT o.platform, o.product_name, o.on_hand, coalesce(r.units, 0) / 7.0 AS daily_units,
       CASE WHEN coalesce(r.units, 0) <> 0 THEN o.on_hand / (r.units / 7.0) END AS days_of_cover
FROM on_hand AS o LEFT JOIN recent AS r ON o.platform = r.platform AND o.product_name = r.product_name
