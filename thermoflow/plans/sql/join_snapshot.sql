-- Each sensor's latest smoothed value beside its subscriber map; sensors missing either side drop out.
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
), lv AS (
    SELECT sensor_id, max(seq) AS seq, arg_max(current_temp, seq) AS current_temp, arg_max(reading_ts, seq) AS reading_ts
FROM w GROUP BY sensor_id
), v AS (
    SELECT * FROM alert_rule_updates
    WHERE user_id IS NOT NULL AND sensor_id IS NOT NULL AND alerts IS NOT NULL
      AND len(list_filter(alerts, lambda a: a IS NULL OR a.name IS NULL OR a.interval_ms IS NULL
              OR a.temp_from IS NULL OR isnan(a.temp_from) OR a.temp_to IS NULL OR isnan(a.temp_to))) = 0
), latest AS (
    SELECT user_id, sensor_id, max(seq) AS seq, arg_max(alerts, seq) AS alerts FROM v GROUP BY user_id, sensor_id
), subs AS (
    SELECT sensor_id, map_from_entries(list({'k': user_id, 'v': alerts})) AS subscribers FROM latest GROUP BY sensor_id
)
SELECT lv.sensor_id, lv.seq, lv.current_temp, lv.reading_ts, subs.subscribers FROM lv JOIN subs ON lv.sensor_id = subs.sensor_id
