"""The Spark log decoders against the plain-Python ones, record by record, on whole tables."""

from __future__ import annotations

import bruteforce as B
import pytest

from thermoflow.sources import logs
from thermoflow.sources.tables import read_table

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_readings_log(spark, data_dir, folder):
    decoded = logs.decode_readings(read_table(spark, f"{data_dir}/{folder}", "temperature_log")).collect()
    for r in decoded:
        reason, vals = B.reading_reason(r.key, r.value)
        assert r.reason == reason, (r.seq, r.value, r.reason, reason)
        if reason is None:
            assert (r.t, r.p, r.reading_ts) == vals, r.value


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_log(spark, data_dir, folder):
    decoded = logs.decode_alerts(read_table(spark, f"{data_dir}/{folder}", "temperature_alert_log")).collect()
    for r in decoded:
        reason, vals = B.alert_reason(r.key, r.value)
        assert r.reason == reason, (r.seq, r.value, r.reason, reason)
        if reason is None:
            assert (r.current_temp, r.reading_ts) == vals, r.value


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_log(spark, data_dir, folder):
    decoded = logs.decode_rule_updates(read_table(spark, f"{data_dir}/{folder}", "alert_config_log")).collect()
    for r in decoded:
        reason, vals = B.rule_reason(r.key, r.value)
        assert r.reason == reason, (r.seq, r.value, r.reason, reason)
        if reason is None:
            assert [(a.name, a.temp_from, a.temp_to) for a in r.alerts] == vals, r.value
