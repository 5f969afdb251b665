-- Each sensor's latest value beside every rule of its subscribers' latest lists.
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
), v AS (
    SELECT * FROM alert_rule_updates
    WHERE user_id IS NOT NULL AND sensor_id IS NOT NULL AND alerts IS NOT NULL
      AND len(list_filter(alerts, lambda a: a IS NULL OR a.name IS NULL OR a.interval_ms IS NULL
              OR a.temp_from IS NULL OR isnan(a.temp_from) OR a.temp_to IS NULL OR isnan(a.temp_to))) = 0
), latest AS (
    SELECT user_id, sensor_id, max(seq) AS seq, arg_max(alerts, seq) AS alerts FROM v GROUP BY user_id, sensor_id
), lv AS (
    SELECT sensor_id, max(seq) AS seq, arg_max(current_temp, seq) AS current_temp, arg_max(reading_ts, seq) AS reading_ts
    FROM upd GROUP BY sensor_id
), ex AS (
    SELECT lv.sensor_id, l.user_id, l.alerts, lv.current_temp, lv.reading_ts, unnest(range(len(l.alerts))) AS rule_pos
    FROM lv JOIN latest l ON lv.sensor_id = l.sensor_id
)
SELECT sensor_id, user_id, CAST(rule_pos AS INTEGER) AS rule_pos, alerts[rule_pos + 1].name AS name,
       alerts[rule_pos + 1].temp_from AS temp_from, alerts[rule_pos + 1].temp_to AS temp_to,
       alerts[rule_pos + 1].interval_ms AS interval_ms, alerts[rule_pos + 1].message AS message,
       alerts[rule_pos + 1].email AS email, current_temp, reading_ts
FROM ex
