"""Randomized checks of the skew-safe session operators against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventframe.operators.sessions import extend_sessions, join_slices, overlapping_session_pairs, sessionize

BASE = dt.datetime(2025, 3, 3, 0, 0)
GAP = 60

events = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.integers(0, 3000), st.sampled_from([0, 60, 120, 180, 3600, 3660])),
        st.integers(0, 999_999),
    ),
    min_size=1,
    max_size=60,
)


def brute_sessions(rows, gap=GAP):
    by_key = {}
    for k, s, us in rows:
        by_key.setdefault(k, []).append(BASE + dt.timedelta(seconds=s, microseconds=us))
    out = []
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last <= dt.timedelta(seconds=gap):
                last, n = t, n + 1
            else:
                out.append((k, start, last + dt.timedelta(seconds=gap), n))
                start = last = t
                n = 1
        out.append((k, start, last + dt.timedelta(seconds=gap), n))
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, gap=st.sampled_from([0, 7, 60, 90, 3600]))
def test_sessionize_matches_brute_force(spark, rows, gap):
    # Whole seconds plus a microsecond part put events on and just past the gap.
    times = [(k, s, us if us % 3 == 0 else 0) for k, s, us in rows]
    df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(seconds=s, microseconds=us)) for k, s, us in times], "k string, t timestamp"
    )
    got = sorted((tuple(r) for r in sessionize(df, "k", "t", gap).collect()), key=repr)
    assert got == brute_sessions(times, gap)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    spans=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20_000), st.integers(1, 9_000), st.integers(1, 5)),
        min_size=1,
        max_size=25,
    ),
    bucket=st.sampled_from([60, 3600]),
)
def test_overlapping_pairs_match_all_pairs(spark, spans, bucket):
    rows = [(k, BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=s + d), n) for k, s, d, n in spans]
    df = spark.createDataFrame(rows, "k string, window_start timestamp, window_end timestamp, n bigint")
    got = sorted((tuple(r) for r in overlapping_session_pairs(df, "k", bucket).collect()), key=repr)
    expected = sorted(
        ((a[0], a[1], a[2], a[3], b[1], b[2], b[3]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] < a[2]),
        key=repr,
    )
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, cut=st.lists(st.booleans(), min_size=60, max_size=60))
def test_extending_sessions_batch_by_batch_matches_all_at_once(spark, rows, cut):
    times = [(k, s, us if us % 3 == 0 else 0) for k, s, us in rows]
    data = [(k, BASE + dt.timedelta(seconds=s, microseconds=us)) for k, s, us in times]
    first = [r for r, c in zip(data, cut) if c]
    second = [r for r, c in zip(data, cut) if not c]
    schema = "k string, t timestamp"
    earlier = sessionize(spark.createDataFrame(first, schema), "k", "t", GAP) if first else None
    got = extend_sessions(earlier, spark.createDataFrame(second, schema), "k", "t", GAP)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_sessions(times)


def test_pieces_are_shuffled_without_helper_columns(spark):
    pieces = spark.sql("select string(id % 3) k, timestamp_seconds(id * 50) _first, timestamp_seconds(id * 50 + 9) _last, id n from range(90)")
    joined = join_slices(pieces, "k", GAP)
    shuffled = joined._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(k#")[1]
    assert "_last" in shuffled and "unix_micros" not in shuffled


def test_pieces_that_overlap_or_lie_inside_others_are_joined(spark):
    spans = [("a", 0, 500), ("a", 10, 20), ("a", 560, 560), ("a", 621, 700), (None, 0, 0), (None, 0, 60), (None, 121, 121)]
    for kind in ("timestamp", "timestamp_ntz"):
        rows = [(k, BASE + dt.timedelta(seconds=a), BASE + dt.timedelta(seconds=b), 1) for k, a, b in spans]
        got = join_slices(spark.createDataFrame(rows, f"k string, _first {kind}, _last {kind}, n long"), "k", GAP).collect()
        found = {(r.k, (r.window_start - BASE).seconds, (r.window_end - BASE).seconds, r.n) for r in got}
        assert found == {("a", 0, 620, 3), ("a", 621, 760, 1), (None, 0, 120, 2), (None, 121, 181, 1)}
