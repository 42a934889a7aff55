-- Sales a stream fed one broker hour per micro-batch drops: window end at or before
-- the latest sale time of batches up to two before, minus two minutes.
WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, broker_ts) AS batch_hour,
           MAX(event_time) FILTER (WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL) AS m
    FROM events GROUP BY ALL
),
marks AS (
    SELECT batch_hour, MAX(m) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 2 MINUTE AS watermark
    FROM hours
)
SELECT s.record_id, s.event_id, s.platform, s.event_time, s.total, m.batch_hour, m.watermark
FROM events AS s JOIN marks AS m ON time_bucket(INTERVAL 1 HOUR, s.broker_ts) = m.batch_hour
WHERE s.event_type = 'sale' AND s.total IS NOT NULL AND s.event_time IS NOT NULL
  AND m.watermark IS NOT NULL
  AND time_bucket(INTERVAL 1 MINUTE, s.event_time) + INTERVAL 1 MINUTE <= m.watermark
