-- Alerts: matches that pass the cooldown per (user, sensor, rule name), replayed by a recursive CTE.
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
), ch AS (
    SELECT seq, sensor_id, 'reading' AS kind, clock_ms FROM upd
    UNION ALL
    SELECT seq, sensor_id, 'rules' AS kind, clock_ms FROM v
), pairs AS (
    SELECT DISTINCT sensor_id, user_id FROM v
), cv AS (
    SELECT ch.*, u.current_temp, u.reading_ts FROM ch ASOF JOIN upd u ON ch.sensor_id = u.sensor_id AND ch.seq >= u.seq
), cp AS (
    SELECT cv.*, p.user_id FROM cv JOIN pairs p ON cv.sensor_id = p.sensor_id
), jc AS (
    SELECT cp.seq, cp.user_id, cp.kind, cp.sensor_id, cp.clock_ms, cp.current_temp, cp.reading_ts, v.alerts
    FROM cp ASOF JOIN v ON cp.sensor_id = v.sensor_id AND cp.user_id = v.user_id AND cp.seq >= v.seq
), ex AS (
    SELECT *, unnest(range(len(alerts))) AS rule_pos FROM jc
), er AS (
    SELECT seq, user_id, CAST(rule_pos AS INTEGER) AS rule_pos, kind, sensor_id, clock_ms,
           alerts[rule_pos + 1].name AS name, alerts[rule_pos + 1].temp_from AS temp_from,
           alerts[rule_pos + 1].temp_to AS temp_to, alerts[rule_pos + 1].interval_ms AS interval_ms,
           alerts[rule_pos + 1].message AS message, alerts[rule_pos + 1].email AS email, current_temp, reading_ts
    FROM ex
), mr AS (
    SELECT * FROM er WHERE temp_from <= current_temp AND current_temp <= temp_to
), n AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, sensor_id, name ORDER BY seq, rule_pos) AS rn FROM mr
), cd(user_id, sensor_id, name, rn, last_clock, fired) AS (
    SELECT user_id, sensor_id, name, rn, clock_ms, true FROM n WHERE rn = 1
    UNION ALL
    SELECT n.user_id, n.sensor_id, n.name, n.rn,
           CASE WHEN n.clock_ms - cd.last_clock > n.interval_ms THEN n.clock_ms ELSE cd.last_clock END,
           n.clock_ms - cd.last_clock > n.interval_ms
    FROM cd JOIN n ON n.user_id = cd.user_id AND n.sensor_id = cd.sensor_id AND n.name = cd.name AND n.rn = cd.rn + 1
)
SELECT n.seq, n.rule_pos, n.sensor_id, n.user_id AS target_id, n.email, n.name, n.current_temp, n.reading_ts, n.message,
       epoch_us(n.reading_ts) // 1000 AS record_ms
FROM cd JOIN n ON n.user_id = cd.user_id AND n.sensor_id = cd.sensor_id AND n.name = cd.name AND n.rn = cd.rn
WHERE cd.fired
