"""Backtest, episodes and deliveries from requests against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import model
import pytest

from thermoflow.operators import prefix
from thermoflow.plans import jobs
from thermoflow.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]
EPOCH, MILLISECOND = dt.datetime(1970, 1, 1), dt.timedelta(milliseconds=1)


def _rows(df):
    return [x.asDict(recursive=True) for x in df.collect()]


def _model_inputs(spark, folder):
    return model.updates(_rows(read_table(spark, folder, "sensor_readings"))), _rows(read_table(spark, folder, "alert_rule_updates"))


@pytest.fixture(params=[None, "7"], ids=["whole keys", "split keys"])
def chunk_rows(spark, request):
    if request.param:
        spark.conf.set(prefix.ROWS_PER_CHUNK_CONF, request.param)
    yield
    spark.conf.unset(prefix.ROWS_PER_CHUNK_CONF)


@pytest.mark.parametrize("name", FOLDERS)
def test_backtest(spark, data_dir, name):
    updates, rule_updates = _model_inputs(spark, f"{data_dir}/{name}")
    latest = {}
    for u in sorted(filter(model.valid_rule, rule_updates), key=lambda u: u["seq"]):
        latest[u["user_id"], u["sensor_id"]] = u
    # the current lists, as if set before the first reading
    fired = model.alerts(updates, [{**u, "seq": -1 - n} for n, u in enumerate(latest.values())])
    alerts = Counter((a["target_id"], a["sensor_id"], a["rule_pos"]) for a in fired)
    temps = defaultdict(list)
    for u in updates:
        temps[u["sensor_id"]].append(u["current_temp"])
    want = {
        (user, sensor, pos, r["name"], sum(r["temp_from"] <= t <= r["temp_to"] for t in temps[sensor]), alerts[user, sensor, pos])
        for (user, sensor), u in latest.items() for pos, r in enumerate(u["alerts"])
    }
    got = [tuple(r) for r in jobs.backtest_current_rules(spark, f"{data_dir}/{name}").collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_episodes(spark, data_dir, name, chunk_rows):
    updates, rule_updates = _model_inputs(spark, f"{data_dir}/{name}")
    alerts = Counter((a["target_id"], a["sensor_id"], a["name"], a["seq"]) for a in model.alerts(updates, rule_updates))
    open_, want = defaultdict(dict), []
    for c in model.changes(updates, rule_updates):
        user, sensor, temp = c["user_id"], c["sensor_id"], c["current_temp"]
        hits = {a["name"] for a in c["alerts"] if a["temp_from"] <= temp <= a["temp_to"]}
        running = open_[user, sensor]
        for rule in set(running) - hits:
            start, start_ms, temps, raised = running.pop(rule)
            want.append((user, sensor, rule, start, c["seq"], start_ms, c["clock_ms"], len(temps), min(temps), max(temps), raised))
        for rule in hits:
            start, start_ms, temps, raised = running.get(rule, (c["seq"], c["clock_ms"], [], 0))
            running[rule] = start, start_ms, [*temps, temp], raised + alerts[user, sensor, rule, c["seq"]]
    for (user, sensor), running in open_.items():
        for rule, (start, start_ms, temps, raised) in running.items():
            want.append((user, sensor, rule, start, None, start_ms, None, len(temps), min(temps), max(temps), raised))
    got = [tuple(r) for r in jobs.alert_episodes(spark, f"{data_dir}/{name}").collect()]
    assert len(got) == len(want) and set(got) == set(want)
