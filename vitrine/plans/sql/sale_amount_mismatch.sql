-- Sales whose total differs from unit price times quantity rounded half-up to cents.
SELECT record_id, event_id, platform, quantity, unit_price, total, expected_total
FROM (
    SELECT *, CAST(round(CAST(CAST(unit_price * quantity AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS expected_total
    FROM events
    WHERE event_type = 'sale' AND total IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(total)
)
WHERE abs(total - expected_total) > 0.005
