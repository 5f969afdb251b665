-- The latest valid rule list per (user, sensor).
WITH v AS (
    SELECT * FROM alert_rule_updates
    WHERE user_id IS NOT NULL AND sensor_id IS NOT NULL AND alerts IS NOT NULL
      AND len(list_filter(alerts, lambda a: a IS NULL OR a.name IS NULL OR a.interval_ms IS NULL
              OR a.temp_from IS NULL OR isnan(a.temp_from) OR a.temp_to IS NULL OR isnan(a.temp_to))) = 0
)
SELECT user_id, sensor_id, max(seq) AS seq, arg_max(alerts, seq) AS alerts
FROM v GROUP BY user_id, sensor_id
