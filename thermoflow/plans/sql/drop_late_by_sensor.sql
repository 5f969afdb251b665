-- Stream time per sensor (largest earlier record time) and whether the window had closed.
WITH r AS (
    SELECT DISTINCT ON (seq) seq, sensor_id, record_ms
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND t IS NOT NULL AND isfinite(t)
), s AS (
    SELECT seq, sensor_id, record_ms - ((record_ms % 300000) + 300000) % 300000 AS window_start_ms,
           max(record_ms) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time_ms
    FROM r
)
SELECT seq, sensor_id, window_start_ms, stream_time_ms,
       coalesce(window_start_ms + 300000 <= stream_time_ms, false) AS late
FROM s
