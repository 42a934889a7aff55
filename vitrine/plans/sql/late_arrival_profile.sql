-- Records and largest lag per platform and delay band.
SELECT platform,
       CASE WHEN lag < 0 THEN 'early' WHEN lag < 1 THEN '<1s' WHEN lag < 60 THEN '1s-1m' WHEN lag < 300 THEN '1m-5m'
            WHEN lag < 1800 THEN '5m-30m' WHEN lag < 3600 THEN '30m-1h' ELSE '1h+' END AS band,
       COUNT(*) AS records, MAX(lag) AS max_lag_seconds
FROM (
    SELECT platform, (epoch_us(broker_ts) - epoch_us(event_time)) / 1000000.0 AS lag
    FROM events WHERE event_time IS NOT NULL
)
GROUP BY ALL
