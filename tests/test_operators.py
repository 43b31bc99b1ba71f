"""Edge cases and laws of the operators, on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import zoneinfo

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from compare import spark_rows
from eventframe.functions.lines import parse_line_columns
from eventframe.functions.timeparse import parse_utc_time
from eventframe.operators.conform import conform
from eventframe.operators.heavy_hitters import heavy_keys
from eventframe.operators.local_time import wall_clock_to_instant
from eventframe.operators.paging import paginate
from eventframe.operators.sessions import previous_event_gaps, sessionize
from eventframe.operators.windows import sliding_counts, tumbling_counts
from eventframe.plans import event_log as E
from eventframe.plans import staff as S
from eventframe.sources.event_log import parse_lines, valid_events
from eventframe.workspace import fresh_dir

# Made up for the tests: window edges, gaps of exactly and just over 5 minutes, disorder and repeats.
TIMES = {
    "edge": ["09:00:00", "09:09:59", "09:10:00", "09:20:00"],
    "gap": ["11:02:00", "11:07:00", "11:12:01"],
    "twice": ["13:41:00", "13:38:00", "13:41:00"],
}


def _t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-05-06 {hms}")


@pytest.fixture(scope="module")
def small_log(spark):
    rows = [(k, f"2024-05-06 {t}") for k, ts in TIMES.items() for t in ts]
    df = spark.createDataFrame(rows, "event_id string, time_received string")
    return valid_events(df).select("event_id", "event_time")


def _counts(df):
    return sorted((r["event_id"], r["window_start"], r["n"]) for r in df.collect())


def _expected(by_key):
    return sorted((k, _t(start), n) for k, windows in by_key.items() for start, n in windows)


def test_tumbling_windows_on_edges(small_log):
    assert _counts(tumbling_counts(small_log, "event_id", "event_time")) == _expected({
        "edge": [("09:00:00", 2), ("09:10:00", 1), ("09:20:00", 1)],
        "gap": [("11:00:00", 2), ("11:10:00", 1)],
        "twice": [("13:30:00", 1), ("13:40:00", 2)],
    })


def test_sliding_windows_on_edges(small_log):
    assert _counts(sliding_counts(small_log, "event_id", "event_time")) == _expected({
        "edge": [("08:55:00", 1), ("09:00:00", 2), ("09:05:00", 2), ("09:10:00", 1), ("09:15:00", 1), ("09:20:00", 1)],
        "gap": [("10:55:00", 1), ("11:00:00", 2), ("11:05:00", 2), ("11:10:00", 1)],
        "twice": [("13:30:00", 1), ("13:35:00", 3), ("13:40:00", 2)],
    })


def test_sessions_merge_exact_gap(small_log):
    found = sessionize(small_log, "event_id", "event_time", 300).collect()
    got = sorted((r["event_id"], r["window_start"], r["window_end"], r["n"]) for r in found)
    assert got == [
        ("edge", _t("09:00:00"), _t("09:05:00"), 1),
        ("edge", _t("09:09:59"), _t("09:15:00"), 2),
        ("edge", _t("09:20:00"), _t("09:25:00"), 1),
        ("gap", _t("11:02:00"), _t("11:12:00"), 2),
        ("gap", _t("11:12:01"), _t("11:17:01"), 1),
        ("twice", _t("13:38:00"), _t("13:46:00"), 3),
    ]


def test_session_boundary_one_microsecond(spark):
    rows = [("k", "2024-03-01 00:00:00"), ("k", "2024-03-01 00:02:00"), ("k", "2024-03-01 00:04:00.000001"), ("k", None)]
    df = valid_events(spark.createDataFrame(rows, "event_id string, time_received string"))
    got = sorted((r["window_start"], r["window_end"], r["n"]) for r in sessionize(df, "event_id", "event_time", 120).collect())
    base = dt.datetime(2024, 3, 1)
    assert got == [
        (base, base + dt.timedelta(minutes=4), 2),
        (base + dt.timedelta(minutes=4, microseconds=1), base + dt.timedelta(minutes=6, microseconds=1), 1),
    ]


@pytest.mark.parametrize("gap_seconds", [60, 300, 7200])
def test_sessionize_equals_session_window(spark, sf001, gap_seconds):
    ev = E.log_events(spark, sf001)
    ours = sessionize(ev, "event_id", "event_time", gap_seconds)
    builtin = ev.groupBy("event_id", F.session_window("event_time", f"{gap_seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    ).select("event_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    assert ours.exceptAll(builtin).count() == 0 and builtin.exceptAll(ours).count() == 0
    assert ours.agg(F.sum("n")).first()[0] == ev.count()


def test_a_busy_key_is_summed_up_before_the_shuffle(spark, capsys):
    seconds = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3000)  # one key, most rows within an hour
    events = spark.range(200_000).select(F.when(F.col("id") % 100 > 0, "busy").otherwise("calm").alias("k"), seconds.alias("t"))
    sessions = sessionize(events, "k", "t", 60)
    assert {(r.k, r.n) for r in sessions.collect() if r.k == "busy"} == {("busy", 198_000)}
    sessions.explain()
    plan = capsys.readouterr().out
    before_last_sort = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "partial_count" in before_last_sort and "Sort" not in before_last_sort


def test_window_report_replaces_the_one_before(spark, data_root):
    for folder in ("sf0.001", "odd"):
        report = E.window_report(spark, f"{data_root}/{folder}", name="rerun_report")
        for kind in ("tumbling", "sliding", "session"):
            assert spark_rows(spark.table(f"rerun_report_{kind}")) == spark_rows(report.where(F.col("kind") == kind).drop("kind"))


def test_sessions_of_a_key_never_overlap(spark, sf001):
    s = E.session_counts(spark, sf001).alias("a")
    b = E.session_counts(spark, sf001).alias("b")
    overlap = s.join(
        b,
        F.col("a.event_id").eqNullSafe(F.col("b.event_id"))
        & (F.col("a.window_start") < F.col("b.window_start"))
        & (F.col("b.window_start") < F.col("a.window_end")),
    )
    assert overlap.count() == 0


def test_gap_profile_law(spark, sf001):
    ev = E.log_events(spark, sf001)
    keys = ev.select("event_id").distinct().count()
    assert previous_event_gaps(ev, "event_id", "event_time").count() == ev.count() - keys
    assert E.gap_profile(spark, sf001).agg(F.sum("n")).first()[0] == ev.count() - keys


def test_time_parsing(spark):
    cases = {
        "2025-03-03 00:03:40": dt.datetime(2025, 3, 3, 0, 3, 40),
        "2025-03-03T00:03:40.5": dt.datetime(2025, 3, 3, 0, 3, 40, 500000),
        "  2025-03-03 00:03:40.123456 ": dt.datetime(2025, 3, 3, 0, 3, 40, 123456),
        "2025-03-03 00:03:40.1234567": None,
        "2025-02-30 00:00:00": None,
        "2025-03-03 24:00:00": None,
        "2025-03-0510:11:12": None,
        "2025/03/05 10:11:12": None,
        "17/03/2025 10:11:12": None,
        "2025-03-03": None,
        "": None,
        "n/a": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_utc_time("s").alias("t"))
    assert {r["s"]: r["t"] for r in df.collect()} == cases


def test_line_splitting(spark):
    # Malformed lines made up for the test, one per kind the feed contains.
    cases = {
        "u1  2025-03-03 00:00:00": ("u1", "2025-03-03 00:00:00", None),
        "u1   2025-03-03 00:00:00": ("u1", " 2025-03-03 00:00:00", None),
        "u1    2025-03-03 00:00:00": ("u1", "", "bad_time"),
        "u1  2025-03-03 00:00:00  extra": ("u1", "2025-03-03 00:00:00", None),
        "  2025-03-03 00:00:00": ("", "2025-03-03 00:00:00", None),
        "u1 2025-03-03 00:00:00": (None, None, "no_separator"),
        "u1\t2025-03-03 00:00:00": (None, None, "no_separator"),
        "u1": (None, None, "no_separator"),
        "": (None, None, "no_separator"),
        "u1  ": ("u1", "", "bad_time"),
        "2025-03-03 00:00:00  u1": ("2025-03-03 00:00:00", "u1", "bad_time"),
    }
    parts = parse_line_columns("v")
    df = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", parts["session_id"].alias("k"), parts["time_text"].alias("t"), parts["reason"].alias("r")
    )
    assert {r["v"]: (r["k"], r["t"], r["r"]) for r in df.collect()} == cases


def test_strict_parsing_stops_at_a_line_without_a_second_field(spark):
    lines = spark.createDataFrame([("u1  2025-03-03 00:00:00",), ("u1  later",)], "value string")  # made up for the test
    assert parse_lines(lines, strict=True).collect() == parse_lines(lines).collect()
    for broken in ("u1", None):
        with pytest.raises(Exception, match="line without a second field"):
            parse_lines(lines.union(spark.createDataFrame([(broken,)], "value string")), strict=True).collect()


def test_pages_partition_the_sorted_rows(spark, sf0001):
    staff = S.read_staff(spark, sf0001).select("staff_id")
    n = staff.count()
    ids = []
    for offset in range(0, n + 7, 7):
        ids += [r[0] for r in paginate(staff, [F.col("staff_id")], 7, offset).collect()]
    assert ids == sorted(r[0] for r in staff.collect())
    assert paginate(staff, [F.col("staff_id")], 5, n).count() == 0


def test_conform_is_idempotent(spark, sf001):
    from eventframe.plans.inbound import PROFILE_TARGET, conformed_profile, read_inbound

    once = conformed_profile(read_inbound(spark, sf001))
    twice = conform(once, PROFILE_TARGET)
    assert spark_rows(once) == spark_rows(twice)


def test_heavy_keys_bounds(spark, sf001):
    ev = E.log_events(spark, sf001)
    total = ev.count()
    exact = {r[0]: r[1] for r in ev.groupBy("event_id").count().collect() if r[0] is not None}
    est = {r[0]: r[1] for r in heavy_keys(ev, "event_id").collect()}
    for key, c in exact.items():
        if c >= 0.01 * total:
            assert key in est
        if c < 0.005 * total:
            assert key not in est
    for key, e in est.items():
        assert abs(e - exact[key]) <= 0.002 * total



def test_approx_hourly_keys_error(spark, sf001):
    approx = {r[0]: (r[2], r[3]) for r in E.approx_hourly_active_keys(spark, sf001).collect()}
    exact = {r[0]: (r[2], r[3]) for r in E.hourly_active_keys(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    within_10 = 0
    for hour, (a, n) in approx.items():
        e, n_exact = exact[hour]
        assert n == n_exact
        assert abs(a - e) <= max(3, 0.15 * e)
        within_10 += abs(a - e) <= max(2, 0.10 * e)
    assert within_10 >= 0.95 * len(approx)


def test_session_length_quantiles_rank(spark, sf001):
    import math

    lengths = sorted(
        (r["window_end"] - r["window_start"]).total_seconds() for r in E.session_counts(spark, sf001).collect()
    )
    got = E.approx_session_duration_quantiles(spark, sf001).first()
    n = len(lengths)
    assert got["sessions"] == n
    for q, v in [(0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])]:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_wall_clock_to_instant_against_zoneinfo(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/local_times.parquet")
    got = rows.select("local_time", "zone", wall_clock_to_instant("local_time", "zone").alias("i")).collect()
    known = zoneinfo.available_timezones()
    for r in got:
        if r["local_time"] is None or r["zone"] not in known:
            assert r["i"] is None
            continue
        # fold=0 takes the offset in force before a transition: a skipped wall
        # time moves forward by the jump, a repeated one takes the earlier offset.
        expected = r["local_time"].replace(tzinfo=zoneinfo.ZoneInfo(r["zone"]), fold=0)
        want = expected.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r["i"] == want, (r["local_time"], r["zone"])


def test_skipped_new_york_wall_time(spark):
    df = spark.createDataFrame([Row(t="2025-03-09 02:30:00", z="America/New_York")]).select(
        wall_clock_to_instant(F.col("t").cast("timestamp_ntz"), F.col("z")).alias("i")
    )
    assert df.first()["i"] == dt.datetime(2025, 3, 9, 7, 30)


def test_repeated_rows_count_once_in_sessions(spark):
    # Made-up log: exact repeats, the same time written in other ways, rows without key or valid time.
    texts = ["2025-03-03 00:04:59", "2025-03-03 00:05:00", "2025-03-03T00:05:00", " 2025-03-03 00:05:00", "2025-03-03 00:10:00", "2025-03-03 00:15:01"]
    rows = [(k, t) for k in ("a", None, "") for t in [*texts, *texts[:3], texts[1], "n/a", None, None]]
    folder = fresh_dir(spark, "log")
    spark.createDataFrame(rows, "event_id string, time_received string").repartition(4).write.parquet(f"{folder}/event_log.parquet")
    sessions = E.session_counts_distinct(spark, folder)
    found = {(r.event_id, f"{r.window_start:%H:%M:%S}", f"{r.window_end:%H:%M:%S}", r.n) for r in sessions.collect()}
    assert found == {(k, *s) for k in ("a", None, "") for s in (("00:04:59", "00:15:00", 5), ("00:15:01", "00:20:01", 1))}
    # Distinct events are summed up after they are brought together by slice of time, not before.
    plan = sessions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    _, by_key, by_slice, _ = plan.split("Exchange hashpartitioning(event_id")
    assert "partial_count" in by_key and "partial_count" not in by_slice
