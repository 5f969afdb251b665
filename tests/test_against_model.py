"""The Spark feeds against the row-by-row model, on the small tables and the odd ones."""

from __future__ import annotations

import model
import pytest

from thermoflow.operators import rules, windows
from thermoflow.sources.tables import read_table


def _as_dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _same(got, expected, key):
    g = {key(x): x for x in got}
    e = {key(x): x for x in expected}
    assert len(g) == len(got) and set(g) == set(e)
    for k, x in e.items():
        for c, v in x.items():
            if c in g[k]:
                assert g[k][c] == v, (k, c, g[k][c], v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    r = read_table(spark, folder, "sensor_readings")
    u = read_table(spark, folder, "alert_rule_updates")
    return r, u, _as_dicts(r), _as_dicts(u)


def test_lateness_both_scopes(inputs):
    r, _, rr, _ = inputs
    for scope in ("sensor_id", "source_partition"):
        exp = [dict(seq=a["seq"], stream_time_ms=b, late=c) for a, b, c in model.late_marks(rr, scope)]
        _same(_as_dicts(windows.late_flags(r, (scope,))), exp, lambda x: x["seq"])
