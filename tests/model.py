"""A small row-by-row model of the feeds, written for clarity rather than speed.

It replays the inputs in seq order with plain dictionaries, the way a single-threaded
stream processor would, and serves as the brute-force oracle of the Spark jobs in tests.
"""

from __future__ import annotations

import math
from collections import defaultdict

WINDOW_MS = 300_000


def _finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def clean(readings):
    seen = set()
    out = []
    for r in sorted(readings, key=lambda r: r["seq"]):
        if r["sensor_id"] is None or not _finite(r["t"]) or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        out.append(r)
    return out


def late_marks(readings, scope="sensor_id"):
    """(reading, stream_time, late) for each clean reading in seq order."""
    top = {}
    out = []
    for r in clean(readings):
        k = r[scope]
        st = top.get(k)
        start = r["record_ms"] - r["record_ms"] % WINDOW_MS
        late = st is not None and start + WINDOW_MS <= st
        out.append((r, st, late))
        top[k] = r["record_ms"] if st is None else max(st, r["record_ms"])
    return out


def updates(readings, scope="sensor_id"):
    state = {}
    out = []
    for r, _, late in late_marks(readings, scope):
        if late:
            continue
        start = r["record_ms"] - r["record_ms"] % WINDOW_MS
        key = (r["sensor_id"], start)
        v = r["t"] if key not in state else (state[key] + r["t"]) / 2
        state[key] = v
        out.append(dict(seq=r["seq"], sensor_id=r["sensor_id"], window_start_ms=start, current_temp=v,
                        reading_ts=r["reading_ts"], clock_ms=r["clock_ms"]))
    return out


def windows_last(ups):
    last = {}
    for u in ups:
        last[(u["sensor_id"], u["window_start_ms"])] = u
    return last


def throttle(ups, interval=60_000):
    last = {}
    out = []
    for u in ups:
        k = u["sensor_id"]
        if k not in last or u["clock_ms"] - last[k] > interval:
            last[k] = u["clock_ms"]
            out.append(u)
    return out


def valid_rule(u):
    if u["user_id"] is None or u["sensor_id"] is None or u["alerts"] is None:
        return False
    for a in u["alerts"]:
        if a is None or a["name"] is None or a["interval_ms"] is None:
            return False
        for b in (a["temp_from"], a["temp_to"]):
            if b is None or math.isnan(b):
                return False
    return True


def changes(ups, rule_updates):
    """(change, user, list, value) rows of the as-of join."""
    events = [("reading", u["seq"], u) for u in ups]
    events += [("rules", u["seq"], u) for u in rule_updates if valid_rule(u)]
    events.sort(key=lambda e: e[1])
    value = {}
    lists = defaultdict(dict)
    out = []
    for kind, seq, e in events:
        x = e["sensor_id"]
        if kind == "reading":
            value[x] = e
        else:
            lists[x][e["user_id"]] = e["alerts"]
        if x not in value:
            continue
        v = value[x]
        for user, alerts in lists[x].items():
            out.append(dict(seq=seq, user_id=user, kind=kind, sensor_id=x, clock_ms=e["clock_ms"],
                            current_temp=v["current_temp"], reading_ts=v["reading_ts"], alerts=alerts))
    return out


def alerts(ups, rule_updates):
    cands = []
    for c in changes(ups, rule_updates):
        for pos, a in enumerate(c["alerts"]):
            if a["temp_from"] <= c["current_temp"] <= a["temp_to"]:
                cands.append((c, pos, a))
    cands.sort(key=lambda t: (t[0]["seq"], t[1]))
    fired_at = {}
    out = []
    for c, pos, a in cands:
        k = (c["user_id"], c["sensor_id"], a["name"])
        if k not in fired_at or c["clock_ms"] - fired_at[k] > a["interval_ms"]:
            fired_at[k] = c["clock_ms"]
            out.append(dict(seq=c["seq"], rule_pos=pos, sensor_id=c["sensor_id"], target_id=c["user_id"],
                            email=a["email"], name=a["name"], current_temp=c["current_temp"],
                            reading_ts=c["reading_ts"], message=a["message"]))
    return out
