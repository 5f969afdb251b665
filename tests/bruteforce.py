"""Plain-Python decoders of the JSON logs, record by record, as oracles for the Spark ones."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+(\.0*)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?")


def _reject_constant(name):
    raise ValueError(name)


def strict_object(text):
    """The dict of one strict JSON object, or None."""
    try:
        v = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def number(v, allow_overflow=False):
    """(ok, value) for a JSON number or a string holding one."""
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        x = float(v)
        return (math.isfinite(x) or allow_overflow), x
    if isinstance(v, str) and NUMBER.fullmatch(v):
        x = float(v)
        return math.isfinite(x), x
    return False, None


def iso_local(v):
    if not isinstance(v, str):
        return None
    m = ISO.fullmatch(v)
    if not m:
        return None
    frac = (m.group(9) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)),
                           int(m.group(7) or 0), int(frac))
    except ValueError:
        return None


def reading_reason(key, value):
    if value is None or value == "":
        return "empty", None
    o = strict_object(value)
    if o is None:
        return "malformed", None
    t, p, ts = o.get("t"), o.get("p"), o.get("timestamp")
    ok_t, tv = number(t) if t is not None else (True, None)
    ok_p, pv = number(p) if p is not None else (True, None)
    tsv = iso_local(ts) if ts is not None else None
    if not ok_t or not ok_p or (ts is not None and tsv is None):
        return "malformed", None
    if t is None or ts is None:
        return "missing_field", None
    if key is None:
        return "missing_key", None
    return None, (tv, pv, tsv)


def alert_reason(key, value):
    if value is None or value == "":
        return "empty", None
    o = strict_object(value)
    if o is None:
        return "malformed", None
    temp, ts = o.get("currentTemp"), o.get("timestamp")
    ok, tv = number(temp) if temp is not None else (True, None)
    tsv = iso_local(ts) if ts is not None else None
    if not ok or (ts is not None and tsv is None):
        return "malformed", None
    if key is None:
        return "missing_key", None
    return None, (tv, tsv)


def _absent(v):
    return v is None or v == "NaN"


def _integral(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return math.isfinite(v) and v == int(v)
    return isinstance(v, str) and INTEGER.fullmatch(v) is not None


def _holds_text(o, *fields):
    return all(o.get(f) is None or isinstance(o[f], str) for f in fields)


def rule_reason(key, value):
    if value is None or value == "":
        return "empty", None
    o = strict_object(value)
    if o is None:
        return "malformed", None
    alerts = o.get("alerts")
    if alerts is not None and (not isinstance(alerts, list) or any(a is not None and not isinstance(a, dict) for a in alerts)):
        return "malformed", None
    if not _holds_text(o, "userId", "sensorId"):
        return "malformed", None
    for a in alerts or []:
        if a is None:
            continue
        if not _holds_text(a, "name", "message", "email"):
            return "malformed", None
        for f in ("tempFrom", "tempTo"):
            if not _absent(a.get(f)) and not number(a.get(f), allow_overflow=True)[0]:
                return "malformed", None
        if not _absent(a.get("interval")) and not _integral(a.get("interval")):
            return "malformed", None
    if o.get("userId") is None or o.get("sensorId") is None or alerts is None:
        return "missing_field", None
    for a in alerts:
        if a is None or a.get("name") is None or any(_absent(a.get(f)) for f in ("tempFrom", "tempTo", "interval")):
            return "missing_field", None
    if key is None:
        return "missing_key", None
    return None, [(a.get("name"), number(a["tempFrom"], True)[1], number(a["tempTo"], True)[1]) for a in alerts]


def reading_request(path, body):
    """(key, t, p) when a /temp request binds, else None."""
    if path != "/temp" or not body:
        return None
    o = strict_object(body)
    if o is None:
        return None
    vals = []
    for f in ("t", "p"):
        v = o.get(f)
        ok, x = number(v) if v is not None else (True, None)
        if not ok:
            return None
        vals.append(x)
    if o.get("timestamp") is not None and iso_local(o["timestamp"]) is None:
        return None
    return o.get("sensorId"), vals[0], vals[1]


def rule_request(path, body):
    """(key, user, sensor, [(name, from, to, interval)]) when a /temp/configuration request binds."""
    if path != "/temp/configuration" or not body:
        return None
    o = strict_object(body)
    if o is None:
        return None
    alerts = o.get("alerts")
    if alerts is not None and (not isinstance(alerts, list) or any(a is not None and not isinstance(a, dict) for a in alerts)):
        return None
    if not _holds_text(o, "userId", "sensorId") or not all(a is None or _holds_text(a, "name", "message", "email") for a in alerts or []):
        return None
    rules = None
    if alerts is not None:
        rules = []
        for a in alerts:
            if a is None:
                rules.append(None)
                continue
            bounds = []
            for f in ("tempFrom", "tempTo"):
                v = a.get(f)
                ok, x = number(v) if v is not None else (True, None)
                if not ok:
                    return None
                bounds.append(x)
            iv = a.get("interval")
            if iv is not None and not _integral(iv):
                return None
            rules.append((a.get("name"), bounds[0], bounds[1], None if iv is None else int(float(iv))))
    user, sensor = o.get("userId"), o.get("sensorId")
    key = ("null" if user is None else str(user)) + ("null" if sensor is None else str(sensor))
    return key, user, sensor, rules
