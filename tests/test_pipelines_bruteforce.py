"""End-to-end jobs against plain-Python versions built from the row-by-row model."""

from __future__ import annotations

import re

import model
import pytest

from thermoflow.functions.numbers import java_double
from thermoflow.plans import jobs
from thermoflow.sources import logs
from thermoflow.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _time_text(ts):
    if ts is None:
        return "null"
    base = ts.strftime("%Y-%m-%dT%H:%M")
    if ts.second == 0 and ts.microsecond == 0:
        return base
    base += ts.strftime(":%S")
    if ts.microsecond == 0:
        return base
    return base + (f".{ts.microsecond // 1000:03d}" if ts.microsecond % 1000 == 0 else f".{ts.microsecond:06d}")


def _render(name, sensor, message, temp, ts):
    subject = f"{'null' if name is None else name} from sensor {'null' if sensor is None else sensor}"
    body = f"{'null' if message is None else message},\n{'null' if temp is None else java_double(temp)} *C,\n{_time_text(ts)}\n"
    return subject, body


def _recipients(email):
    out = []
    for piece in (email or "").split(","):
        piece = re.sub(r"^\s+|\s+$", "", piece)
        if piece and piece not in out:
            out.append(piece)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_notification_outbox(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    alerts, _ = logs.split(logs.decode_alerts(read_table(spark, path, "temperature_alert_log")), logs.ALERT_LOG_COLUMNS)
    expected = set()
    for a in alerts.collect():
        subject, body = _render(a.name, a.sensor_id, a.message, a.current_temp, a.reading_ts)
        for r in _recipients(a.email):
            expected.add((a.seq, r, subject, body))
    got = jobs.notification_outbox(spark, path).collect()
    assert {(g.seq, g.recipient, g.subject, g.body) for g in got} == expected
    assert len(got) == len(expected) == len({g.delivery_id for g in got})
    exploded = jobs.explode_recipients(spark, path).collect()
    assert {(e.seq, e.recipient, e.subject, e.body) for e in exploded} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_deliveries(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rr = [r.asDict() for r in read_table(spark, path, "sensor_readings").collect()]
    uu = [u.asDict(recursive=True) for u in read_table(spark, path, "alert_rule_updates").collect()]
    expected = set()
    for a in model.alerts(model.updates(rr), uu):
        subject, body = _render(a["name"], a["sensor_id"], a["message"], a["current_temp"], a["reading_ts"])
        for r in _recipients(a["email"]):
            expected.add((a["seq"], a["target_id"], a["rule_pos"], r, subject, body))
    got = jobs.alert_deliveries(spark, path).collect()
    assert {tuple(g) for g in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feeds_from_logs(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    readings, _ = logs.split(logs.decode_readings(read_table(spark, path, "temperature_log")), logs.READING_COLUMNS)
    updates, _ = logs.split(logs.decode_rule_updates(read_table(spark, path, "alert_config_log")), logs.RULE_UPDATE_COLUMNS)
    rr = [r.asDict() for r in readings.collect()]
    uu = [u.asDict(recursive=True) for u in updates.collect()]
    ups = model.updates(rr)
    got = {(a.seq, a.target_id, a.rule_pos) for a in jobs.alert_feed_from_logs(spark, path).collect()}
    assert got == {(a["seq"], a["target_id"], a["rule_pos"]) for a in model.alerts(ups, uu)}
    cur = {c.seq for c in jobs.current_feed_from_log(spark, path).collect()}
    assert cur == {u["seq"] for u in model.throttle(ups)}
    latest = {}
    for u in sorted(uu, key=lambda u: u["seq"]):
        latest[(u["user_id"], u["sensor_id"])] = u["seq"]
    got = {(r.user_id, r.sensor_id): r.seq for r in jobs.latest_rules_from_log(spark, path).collect()}
    assert got == latest
