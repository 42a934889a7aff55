-- Event ids delivered in two or more records, and whether every copy is byte-identical.
SELECT event_id, COUNT(*) AS records, MIN(broker_ts) AS first_seen, MAX(broker_ts) AS last_seen,
       COUNT(DISTINCT payload) = 1 AS identical
FROM events
WHERE event_id IS NOT NULL
GROUP BY ALL
HAVING COUNT(*) >= 2
