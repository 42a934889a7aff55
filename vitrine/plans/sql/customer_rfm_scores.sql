-- Recency, frequency and monetary values per customer and their 1..5 rank scores.
WITH per AS (
    SELECT customer_id, MAX(CAST(event_time AS DATE)) AS last_day, COUNT(*) AS frequency,
           coalesce(CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE), 0.0) AS monetary
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(total)
    GROUP BY ALL
),
valued AS (
    SELECT customer_id, CAST(date_diff('day', last_day, (SELECT MAX(last_day) FROM per)) AS INTEGER) AS recency_days,
           frequency, monetary, COUNT(*) OVER () AS n
    FROM per
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM valued
