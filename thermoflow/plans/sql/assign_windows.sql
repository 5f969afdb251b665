-- Each usable reading (sensor id, finite t, one row per seq) with its five-minute window.
WITH r AS (
    SELECT DISTINCT ON (seq) seq, sensor_id, record_ms
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND t IS NOT NULL AND isfinite(t)
)
SELECT seq, sensor_id, record_ms,
       record_ms - ((record_ms % 300000) + 300000) % 300000 AS window_start_ms,
       record_ms - ((record_ms % 300000) + 300000) % 300000 + 300000 AS window_end_ms
FROM r
