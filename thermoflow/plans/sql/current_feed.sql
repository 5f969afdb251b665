-- Current values: smoothed updates passing the 60 s throttle per sensor, replayed by a recursive CTE.
WITH RECURSIVE r AS (
    SELECT DISTINCT ON (seq) *
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND t IS NOT NULL AND isfinite(t)
), s AS (
    SELECT *, record_ms - ((record_ms % 300000) + 300000) % 300000 AS ws,
           max(record_ms) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
    FROM r
), k AS (
    SELECT * FROM s WHERE st IS NULL OR ws + 300000 > st
), upd AS (
    SELECT seq, sensor_id, clock_ms, reading_ts,
           list_reduce(list(t) OVER (PARTITION BY sensor_id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                       lambda v, x: (v + x) / 2) AS current_temp
    FROM k
), n AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn FROM upd
), th(sensor_id, rn, last_clock, passed) AS (
    SELECT sensor_id, rn, clock_ms, true FROM n WHERE rn = 1
    UNION ALL
    SELECT n.sensor_id, n.rn,
           CASE WHEN n.clock_ms - th.last_clock > 60000 THEN n.clock_ms ELSE th.last_clock END,
           n.clock_ms - th.last_clock > 60000
    FROM th JOIN n ON n.sensor_id = th.sensor_id AND n.rn = th.rn + 1
)
SELECT n.seq, n.sensor_id, n.current_temp, n.reading_ts
FROM th JOIN n ON n.sensor_id = th.sensor_id AND n.rn = th.rn
WHERE th.passed
