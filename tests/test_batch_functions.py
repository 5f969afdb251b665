"""Property tests of the Arrow-batch steps against plain loops: random keys, clocks that
go backwards, repeated seqs and random cuts into batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from thermoflow.operators.throttle import NEVER, _chunk_outcomes, _chunk_starts, _gap_batches
from thermoflow.operators.windows import _fold_batches


def _cut(df: pd.DataFrame, cuts: list[int]):
    bounds = sorted({0, len(df), *[c % (len(df) + 1) for c in cuts]})
    for a, b in zip(bounds, bounds[1:]):
        yield df.iloc[a:b].reset_index(drop=True)


rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "A"]), st.integers(0, 400_000), st.integers(-50, 50)), min_size=1, max_size=60
)


def _gap_model(df, keys, gaps):
    last = {}
    keep = []
    for i, r in enumerate(df.itertuples(index=False)):
        k = tuple(getattr(r, c) for c in keys)
        ok = k not in last or r.clock_ms - last[k] > gaps[i]
        if ok:
            last[k] = r.clock_ms
        keep.append(ok)
    return df[keep].reset_index(drop=True)


@settings(max_examples=200, deadline=None)
@given(rows_st, st.lists(st.integers(0, 100), max_size=5), st.sampled_from([0, 1000, 60_000]))
def test_fixed_gap_throttle_equals_loop(rows, cuts, gap):
    df = pd.DataFrame([(k, i, c) for i, (k, c, _) in enumerate(rows)], columns=["sensor_id", "seq", "clock_ms"])
    df = df.sort_values(["sensor_id", "seq"], kind="stable").reset_index(drop=True)
    out = list(_gap_batches(_cut(df, cuts), ["sensor_id"], "clock_ms", None, gap))
    got = pd.concat(out) if out else df.iloc[:0]
    assert got.reset_index(drop=True).equals(_gap_model(df, ["sensor_id"], [gap] * len(df)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["hot", "Hot", "hot "]), st.integers(0, 300_000),
                  st.sampled_from([0, 5000, 60_000, 120_000, -1])),
        min_size=1, max_size=60,
    ),
    st.lists(st.integers(0, 100), max_size=5),
)
def test_cooldown_equals_loop(rows, cuts):
    df = pd.DataFrame(
        [(u, "s", n, i, 0, c, g) for i, (u, n, c, g) in enumerate(rows)],
        columns=["user_id", "sensor_id", "name", "seq", "rule_pos", "clock_ms", "interval_ms"],
    )
    keys = ["user_id", "sensor_id", "name"]
    df = df.sort_values(keys + ["seq"], kind="stable").reset_index(drop=True)
    out = list(_gap_batches(_cut(df, cuts), keys, "clock_ms", "interval_ms", 0))
    got = pd.concat(out) if out else df.iloc[:0]
    assert got.reset_index(drop=True).equals(_gap_model(df, keys, df["interval_ms"].tolist()))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 300_000), st.sampled_from([0, 5000, 60_000, 10**9])), min_size=1, max_size=80),
    st.lists(st.integers(0, 100), max_size=5),
    st.integers(1, 12),
)
def test_chained_chunks_equal_one_pass(rows, cuts, width):
    df = pd.DataFrame([(k, 1 + i // width, i, c, g) for i, (k, c, g) in enumerate(rows)], columns=["key", "chunk", "seq", "_clock", "_gap"])
    df = df.sort_values(["key", "seq"], ignore_index=True)
    chunks = df.assign(_low=df._clock - df._gap).groupby(["key", "chunk"]).agg(_low=("_low", "max"), _high=("_clock", "max"))
    # bounds over the earlier chunks of the key
    bounds = chunks.groupby("key").cummax().groupby("key").shift(1, fill_value=NEVER).reset_index()
    df = df.merge(bounds, on=["key", "chunk"])
    outcomes = pd.concat(_chunk_outcomes(_cut(df, cuts), ["key", "chunk"]))
    outcomes = outcomes.sort_values(["key", "chunk", "_below"], ignore_index=True)
    starts = pd.concat(_chunk_starts(_cut(outcomes, cuts), ["key", "chunk"]))
    df = df.merge(starts.astype({"chunk": int}), on=["key", "chunk"])
    got = pd.concat(_gap_batches(_cut(df, cuts), ["key", "chunk"], "_clock", "_gap", 0, "_start"))
    want = _gap_model(df.rename(columns={"_clock": "clock_ms"}), ["key"], df._gap.tolist())
    assert got.seq.tolist() == want.seq.tolist()


@settings(max_examples=200, deadline=None)
@given(rows_st, st.lists(st.integers(0, 100), max_size=5), st.booleans())
def test_fold_equals_loop(rows, cuts, last_only):
    recs = []
    for i, (k, c, t) in enumerate(rows):
        seq = i // 2 if i % 3 == 0 else i  # some repeated seqs, as copies of one arrival
        recs.append((seq, k, (c // 300_000) * 300_000, float(t) / 4, pd.Timestamp(0), c))
    df = pd.DataFrame(recs, columns=["seq", "sensor_id", "window_start_ms", "t", "reading_ts", "clock_ms"])
    df = df.sort_values(["sensor_id", "window_start_ms", "seq"], kind="stable").drop_duplicates(
        ["sensor_id", "window_start_ms", "seq"], keep="first"
    )
    df = df.reset_index(drop=True)
    expected = []
    state = {}
    for r in df.itertuples():
        k = (r.sensor_id, r.window_start_ms)
        state[k] = r.t if k not in state else (state[k] + r.t) / 2
        expected.append((r.seq, r.sensor_id, r.window_start_ms, state[k]))
    if last_only:
        last = {}
        for e in expected:
            last[(e[1], e[2])] = e
        expected = sorted(last.values(), key=lambda e: (e[1], e[2]))
    dup = pd.concat([df, df.iloc[::2]]).sort_values(["sensor_id", "window_start_ms", "seq"], kind="stable").reset_index(drop=True)
    out = list(_fold_batches(_cut(dup, cuts), last_only))
    got = pd.concat(out) if out else dup.iloc[:0]
    assert [(r.seq, r.sensor_id, r.window_start_ms, r.current_temp) for r in got.itertuples()] == expected


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(-60, 60, allow_nan=False),
            st.sampled_from([0.1, 0.2, 0.15, -0.0, 1e300, -1e300, 5e-310, 1e-200]),
            st.integers(-4000, 4000).map(lambda i: i / 100),
        ),
        min_size=1,
        max_size=1200,
    ),
    st.floats(-100, 100, allow_nan=False),
)
def test_block_fold_is_bit_identical_to_steps(values, seed):
    from thermoflow.operators.windows import _fold_continue, _fold_loop

    temps = np.array(values, dtype=np.float64)
    got = _fold_continue(seed, temps)
    want = _fold_loop(seed, temps)
    assert got.tobytes() == want.tobytes()
