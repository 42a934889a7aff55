-- June topic revenue against May archive revenue (after corrections) per platform.
WITH merged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_date DESC, total DESC, event_ts DESC NULLS LAST,
                                    platform DESC NULLS LAST, product_name DESC NULLS LAST,
                                    quantity DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
        FROM event_history WHERE event_type = 'sale' AND total IS NOT NULL
    ) WHERE rn = 1
),
may AS (
    SELECT platform, CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS may_revenue
    FROM merged
    WHERE platform IS NOT NULL AND event_ts >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY ALL
),
june AS (
    SELECT platform, CAST(SUM(CASE WHEN isfinite(total) THEN CAST(total AS DECIMAL(18, 2)) END) AS DOUBLE) AS june_revenue
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND platform IS NOT NULL
      AND event_time >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY ALL
)
SELECT platform, coalesce(may_revenue, 0.0) AS may_revenue, coalesce(june_revenue, 0.0) AS june_revenue,
       CASE WHEN coalesce(may_revenue, 0.0) <> 0 THEN coalesce(june_revenue, 0.0) / may_revenue - 1 END AS growth
FROM may FULL OUTER JOIN june USING (platform)
