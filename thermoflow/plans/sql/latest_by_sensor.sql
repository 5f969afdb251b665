-- Each sensor's running fold value after its latest kept reading.
WITH r AS (
    SELECT DISTINCT ON (seq) *
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND t IS NOT NULL AND isfinite(t)
), s AS (
    SELECT *, record_ms - ((record_ms % 300000) + 300000) % 300000 AS ws,
           max(record_ms) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
    FROM r
), k AS (
    SELECT * FROM s WHERE st IS NULL OR ws + 300000 > st
), w AS (
    SELECT sensor_id, ws, max(seq) AS seq,
           list_reduce(list(t ORDER BY seq), lambda v, x: (v + x) / 2) AS current_temp,
           arg_max(reading_ts, seq) AS reading_ts
    FROM k GROUP BY sensor_id, ws
)
SELECT sensor_id, max(seq) AS seq, arg_max(current_temp, seq) AS current_temp, arg_max(reading_ts, seq) AS reading_ts
FROM w GROUP BY sensor_id
