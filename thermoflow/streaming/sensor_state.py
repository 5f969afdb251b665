"""Per-sensor state for the streaming feeds.

For each sensor it holds: the stream time (largest record time seen), the halving-fold values of
the windows that readings can still reach, the latest value, the last clock the current-value feed
passed, every user's rule list and the last firing clock of every (user, rule name). Readings and
rule updates arrive as one stream; a micro-batch's rows of a sensor are sorted into their order of
arrival and replayed, so the result equals the batch jobs whenever micro-batches arrive in that
order. State is never expired. Rows at or before the last one seen are copies or replays and are
skipped.

Spark hands over each key's rows on their own, which costs far more than the work on a sensor's few
rows. So the stateful operator's keys are groups of sensors (:func:`sensor_group`).
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.operators.throttle import CURRENT_INTERVAL_MS
from thermoflow.operators.windows import WINDOW_MS, _fold_continue

#: Into how many groups sensors are dealt. A checkpoint holds for one number only.
GROUPS = 512
#: Windows with more readings than this in a micro-batch are folded one by one.
STEPS = 64
#: Stands for the stream time of a sensor without readings.
NEVER = -(2**62)
#: The state of a group: a JSON object with the fields of each sensor's :class:`SensorState`.
STATE = T.StructType([T.StructField("sensors_json", T.StringType())])

OUTPUT = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("rule_pos", T.IntegerType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("interval_ms", T.LongType()),
        T.StructField("current_temp", T.DoubleType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("record_ms", T.LongType()),
        T.StructField("clock_ms", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

ALERTS_ONLY = ["rule_pos", "target_id", "email", "name", "message", "record_ms"]
#: Rows of one moment: rules before readings, then partition, then offset.
ARRIVAL = ["seq", "is_reading", "source_partition", "source_offset"]


@dataclass(frozen=True)
class Feeds:
    """Which rows to compute: every smoothed update, throttled current values, alerts. With
    ``decisions`` the rows that throttles and cooldowns suppress come too, ``passed`` being false.

    ``judge_late`` is off where readings come with their own verdict on lateness. ``last_of`` "sensor" or
    "window" gives only the last update of each in a micro-batch."""

    updates: bool = False
    current: bool = False
    alerts: bool = False
    decisions: bool = False
    judge_late: bool = True
    last_of: str | None = None

    @property
    def output(self) -> T.StructType:
        """The columns of ``OUTPUT`` that these feeds fill."""
        return OUTPUT if self.alerts else T.StructType([f for f in OUTPUT if f.name not in ALERTS_ONLY])


def sensor_group() -> Column:
    """The group of a row's sensor."""
    return F.pmod(F.xxhash64("sensor_id"), F.lit(GROUPS)).cast("int")


class SensorState:
    """The state of one sensor as plain Python values."""

    def __init__(self, fields: list | None = None):
        self.last, self.stream_time, folds, self.value, self.value_ts_us, self.passed_clock, self.rules, fired = (
            fields or [[], None, [], None, None, None, {}, []]
        )
        self.folds = dict(folds)
        self.fired = {(u, n): c for u, n, c in fired}

    def fields(self) -> list:
        return [
            self.last, self.stream_time, [*self.folds.items()], self.value, self.value_ts_us, self.passed_clock,
            self.rules, [[u, n, c] for (u, n), c in self.fired.items()],
        ]


def _fold(starts: np.ndarray, temps: np.ndarray, folds: dict[int, float]) -> tuple[np.ndarray, dict[int, float]]:
    """The value of its window after each of a sensor's kept readings, and the last value of every window.
    ``folds`` has the values of windows that earlier readings began.

    All windows advance together, one reading a step; a window with many readings is folded on its own."""
    order = np.argsort(starts, kind="stable")
    windows, temps = starts[order], temps[order]
    first = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]])
    counts, values = np.diff(np.r_[first, len(windows)]), temps.copy()
    known = windows[first]
    for start, value in folds.items():
        at = np.searchsorted(known, start)
        if at < len(known) and known[at] == start:
            values[first[at]] = (value + temps[first[at]]) / 2
    for begin, count in zip(first[counts > STEPS].tolist(), counts[counts > STEPS].tolist()):
        values[begin + 1 : begin + count] = _fold_continue(float(values[begin]), temps[begin + 1 : begin + count])
    at, left = first[counts <= STEPS], counts[counts <= STEPS] - 1
    while len(at := at[left > 0] + 1):
        left = left[left > 0] - 1
        values[at] = (values[at - 1] + temps[at]) / 2
    last = dict(zip(known.tolist(), values[first + counts - 1].tolist()))
    out = np.empty(len(values))
    out[order] = values
    return out, last


def _smooth(rows: list[np.ndarray], st: SensorState, judge_late: bool, size_ms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each change of a sensor, in order of arrival, whether it is a reading that was kept, and the
    sensor's value after it with its time. A late reading sees no value."""
    is_reading, record_ms, temps, times, late, closed_ms = rows
    starts = record_ms - record_ms % size_ms
    if judge_late:
        reached = np.where(is_reading, record_ms, NEVER)
        reached = np.maximum.accumulate(np.r_[NEVER if st.stream_time is None else st.stream_time, reached])
        late, closed = starts + size_ms <= reached[:-1], reached[-1:]
        st.stream_time = None if reached[-1] == NEVER else int(reached[-1])
    kept = is_reading & ~late
    at = np.flatnonzero(kept)
    values, value_times = np.full(len(kept), np.nan), np.zeros(len(kept), np.int64)
    if len(at):
        values[at], folds = _fold(starts[at], temps[at], st.folds)
        st.folds |= folds
        if not judge_late:
            closed = closed_ms[at][~np.isnan(closed_ms[at])]
        if len(closed):
            st.folds = {w: v for w, v in st.folds.items() if w + size_ms > closed[-1]}
    value_times[at] = times[at]
    # a rule update sees the value of the last kept reading before it
    updates = np.flatnonzero(~is_reading)
    before = np.searchsorted(at, updates) - 1
    known = before >= 0
    values[updates[known]], value_times[updates[known]] = values[at[before[known]]], times[at[before[known]]]
    if st.value is not None:
        values[updates[~known]], value_times[updates[~known]] = st.value, st.value_ts_us
    if len(at):
        st.value, st.value_ts_us = float(values[at[-1]]), int(times[at[-1]])
    return kept, values, value_times


def _matches(values: np.ndarray, begin: int, updates: list[tuple], st: SensorState) -> Iterator[tuple]:
    """The places, from ``begin`` on, where each rule in force holds the sensor's value, with the rule's
    position, columns and the last firings that it shares. A list is compared at once with all
    values from its update to the user's next one."""

    def compare(user: str, since: int, until: int) -> Iterator[tuple]:
        for pos, r in enumerate(st.rules[user]):
            held = (values[since:until] >= float(r["temp_from"])) & (values[since:until] <= float(r["temp_to"]))
            if held.any():
                columns = {"target_id": user, "rule_pos": pos, **{c: r.get(c) for c in ("name", "email", "message", "interval_ms")}}
                yield begin + since + np.flatnonzero(held), columns, st.fired

    since = dict.fromkeys(st.rules, 0)
    for at, user, alerts in updates:
        if user in since:
            yield from compare(user, since[user], at)
        st.rules[user], since[user] = json.loads(alerts), at
    for user, start in since.items():
        yield from compare(user, start, len(values))


def _cool_down(found: list[tuple], clocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, index in ``found`` and outcome of every match, in order of place and rule position."""
    at = np.concatenate([places for places, _, _ in found])
    rule = np.repeat(np.arange(len(found)), [len(places) for places, _, _ in found])
    order = np.lexsort([np.array([columns["rule_pos"] for _, columns, _ in found])[rule], at])
    at, rule, passed = at[order], rule[order], []
    rules = [((columns["target_id"], columns["name"]), columns["interval_ms"], fired) for _, columns, fired in found]
    for clock, k in zip(clocks[at].tolist(), rule.tolist()):
        key, interval, fired = rules[k]
        passed.append(key not in fired or clock - fired[key] > interval)
        if passed[-1]:
            fired[key] = clock
    return at, rule, np.array(passed, bool)


def process_sensors(
    rows: pd.DataFrame, states: dict[str, SensorState], feeds: Feeds, interval_ms: int = CURRENT_INTERVAL_MS, size_ms: int = WINDOW_MS
) -> list[pd.DataFrame]:
    """Replay one micro-batch of some sensors' rows, each sensor's in their order of arrival, against their
    ``states``. Gives a frame of ``OUTPUT`` rows for each feed."""
    sensors, names = pd.factorize(rows.sensor_id)
    places = np.column_stack([sensors, *[rows[c] if c in rows else rows.kind == "reading" for c in ARRIVAL]]).astype(np.int64)
    order = np.lexsort(places.T[::-1])
    copies = np.r_[False, (places[order[1:]] == places[order[:-1]]).all(axis=1)]
    order = order[~copies]
    rows, places = rows.iloc[order], places[order]
    bounds = np.searchsorted(places[:, 0], np.arange(len(names) + 1)).tolist()

    clocks, is_reading = rows.clock_ms.to_numpy(np.int64), (rows.kind == "reading").to_numpy()
    times = rows.reading_ts.to_numpy("datetime64[us]").astype(np.int64)
    columns = [is_reading, rows.record_ms.to_numpy(np.int64), rows.t.to_numpy(float), times]
    if feeds.judge_late:
        columns += [is_reading, is_reading]
    else:
        columns += [rows.late.eq(True).to_numpy(), rows.closed_ms.to_numpy(float)]
    kept, values, value_times = np.zeros(len(rows), bool), np.full(len(rows), np.nan), np.zeros(len(rows), np.int64)
    passed, found = np.zeros(len(rows), bool), []
    lists = [rows[c].to_numpy() for c in ("user_id", "alerts_json")] if feeds.alerts else []
    for name, begin, end in zip(names, bounds, bounds[1:]):
        st = states.setdefault(name, SensorState())
        if st.last:
            begin += bisect_right(places[begin:end, 1:], st.last, key=np.ndarray.tolist)
        if begin == end:
            continue
        st.last, own = places[end - 1, 1:].tolist(), slice(begin, end)
        kept[own], values[own], value_times[own] = _smooth([c[own] for c in columns], st, feeds.judge_late, size_ms)
        if feeds.current:
            shown = begin + np.flatnonzero(kept[own])
            for at, clock in zip(shown.tolist(), clocks[shown].tolist()):
                if st.passed_clock is None or clock - st.passed_clock > interval_ms:
                    passed[at], st.passed_clock = True, clock
        if feeds.alerts:
            updates = np.flatnonzero(~is_reading[own])
            found += _matches(values[own], begin, [*zip(updates.tolist(), *[c[begin + updates] for c in lists])], st)

    def frame(feed: str, at: np.ndarray, **more) -> pd.DataFrame:
        given = {c: rows[c].to_numpy()[at] for c in ("kind", "seq", "source_partition", "source_offset", "sensor_id", "clock_ms")}
        value = {"current_temp": values[at], "reading_ts": value_times[at].astype("datetime64[us]")}
        return output_frame({"feed": feed, **given, **value, "passed": True, **more}, len(at), feeds.output)

    out = []
    if feeds.updates:
        shown, record_ms = np.flatnonzero(kept), rows.record_ms.to_numpy(np.int64)
        starts = record_ms - record_ms % size_ms
        if feeds.last_of:
            key = {"sensor": places[shown, 0]} | ({"window": starts[shown]} if feeds.last_of == "window" else {})
            shown = shown[~pd.DataFrame(key).duplicated(keep="last").to_numpy()]
        out.append(frame("update", shown, window_start_ms=starts[shown]))
    if feeds.current:
        shown = np.flatnonzero(kept if feeds.decisions else passed)
        out.append(frame("current", shown, interval_ms=np.full(len(shown), interval_ms), passed=passed[shown]))
    if found:
        at, rule, fired = _cool_down(found, clocks)
        shown = fired | feeds.decisions
        at, rule = at[shown], rule[shown]
        of_rule = {c: np.array([columns[c] for _, columns, _ in found], object)[rule] for c in found[0][1]}
        out.append(frame("alert", at, record_ms=value_times[at] // 1000, **of_rule | {"passed": fired[shown]}))
    return out


def output_frame(columns: dict, count: int, schema: T.StructType) -> pd.DataFrame:
    """``count`` rows of ``schema``. Columns that are not given are null, not missing, which keeps text columns text."""

    def column(field: T.StructField):
        given = columns.get(field.name)
        if not isinstance(field.dataType, (T.IntegerType, T.LongType)):
            return given
        return pd.arrays.IntegerArray(np.zeros(count, np.int64) if given is None else np.array(given, np.int64), np.full(count, given is None))

    return pd.DataFrame({field.name: column(field) for field in schema}, index=range(count))


def _states(sensors_json: str | None) -> dict[str, SensorState]:
    return {name: SensorState(fields) for name, fields in json.loads(sensors_json or "{}").items()}


def _joined(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """All batches of a group as one frame. ``pd.concat`` would look through every column for missing values."""
    parts = list(batches)
    return pd.DataFrame({c: np.concatenate([part[c].to_numpy() for part in parts]) for c in parts[0]})


def state_function(feeds: Feeds):
    """The function for ``applyInPandasWithState`` keyed by :func:`sensor_group`."""

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        states = _states(state.get[0] if state.exists else None)
        out = process_sensors(_joined(batches), states, feeds)
        state.update((json.dumps({name: st.fields() for name, st in states.items()}),))
        yield from out

    return fn


def open_function(feeds: Feeds):
    """The function for a cogroup of changes and state, both keyed by :func:`sensor_group`: what
    :func:`state_function` would make of the changes. The state stays as it is."""

    def fn(changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        states = _states(None if state.empty else state.sensors_json.iloc[0])
        out = [part for part in process_sensors(changes, states, feeds) if len(part)]
        return pd.concat(out, ignore_index=True) if out else output_frame({}, 0, feeds.output)

    return fn


SUBSCRIBERS_STATE = T.StructType([T.StructField("lists_json", T.StringType()), T.StructField("version", T.LongType())])
SUBSCRIBERS_OUTPUT = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("subscribers_json", T.StringType()),
    ]
)


def subscribers_function():
    """``applyInPandasWithState`` function keyed by sensor_id over valid rule updates
    (seq, user_id, alerts_json): keeps each user's newest list (an older update arriving
    later never replaces a newer one) and emits the sensor's whole map, numbered, when it changed."""

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        lists_json, version = state.get if state.exists else ("{}", 0)
        lists = json.loads(lists_json)
        changed = False
        for r in rows.itertuples(index=False):
            have = lists.get(r.user_id)
            if have is None or int(r.seq) > have[0]:
                lists[r.user_id] = [int(r.seq), r.alerts_json]
                changed = True
        state.update((json.dumps(lists), version + changed))
        if not changed:
            yield pd.DataFrame([], columns=SUBSCRIBERS_OUTPUT.fieldNames())
            return
        body = ",".join(f"{json.dumps(u)}:{a}" for u, (_, a) in lists.items())
        yield pd.DataFrame([(key[0], version + 1, "{" + body + "}")], columns=SUBSCRIBERS_OUTPUT.fieldNames())

    return fn
