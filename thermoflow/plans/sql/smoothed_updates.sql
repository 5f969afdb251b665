-- Running halving fold per (sensor, window) over the readings that were not late.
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
)
SELECT seq, sensor_id, ws AS window_start_ms,
       list_reduce(list(t) OVER (PARTITION BY sensor_id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   lambda v, x: (v + x) / 2) AS current_temp,
       reading_ts
FROM k
