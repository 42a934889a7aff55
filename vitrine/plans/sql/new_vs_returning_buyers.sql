-- Distinct, first-time and returning buyers per UTC day.
SELECT sale_date, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE sale_date = first_day) AS new_buyers,
       COUNT(*) - COUNT(*) FILTER (WHERE sale_date = first_day) AS returning_buyers
FROM (
    SELECT DISTINCT customer_id, CAST(event_time AS DATE) AS sale_date,
           MIN(CAST(event_time AS DATE)) OVER (PARTITION BY customer_id) AS first_day
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
