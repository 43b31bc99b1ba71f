"""Streams over the line feed against a plain-Python model of their rules.

The replays take the first arrival hours of a small feed, a slice that the
tests make; every result is compared with :mod:`stream_model`.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import stream_model as M
from compare import spark_rows
from eventframe.plans import line_streams as LS
from eventframe.sources.event_log import read_line_feed
from eventframe.streaming import replay
from eventframe.workspace import fresh_dir

GAP = dt.timedelta(seconds=60)
SESSION_DELAY = dt.timedelta(minutes=20)
TEN, FIVE = dt.timedelta(minutes=10), dt.timedelta(minutes=5)


def _utc(rows):
    return sorted(
        (tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in rows), key=repr
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root):
    end = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    lines = read_line_feed(spark, f"{data_root}/{request.param}/line_feed.parquet").where(F.col("received_at") < F.lit(end))
    return lines, M.batches([(r[0], r[1].replace(tzinfo=dt.timezone.utc), r[2]) for r in lines.collect()])


def test_sessions_match_model_with_and_without_a_stop(spark, feed):
    lines, hourly = feed
    expected = sorted(M.sessions(hourly, GAP, SESSION_DELAY), key=repr)
    assert len(expected) > 50
    for stop_after in (None, 5):
        got = LS.replay_sessions(lines, stop_after=stop_after).select(*LS.SESSION_COLUMNS)
        assert _utc(spark_rows(got)) == expected


def test_state_is_spread_as_the_session_says(spark, feed, monkeypatch):
    lines, hourly = feed
    monkeypatch.setattr(replay, "LINES_PER_FILE", 20)  # the hours after the stop may have another number of files
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        closed = LS.replay_sessions(lines, stop_after=5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _utc(spark_rows(closed.select(*LS.SESSION_COLUMNS))) == sorted(M.sessions(hourly, GAP, SESSION_DELAY), key=repr)
    root = closed.inputFiles()[0].removeprefix("file://").split("/output/")[0]
    assert sorted(p.name for p in Path(root, "checkpoint/state/0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]


def test_small_hours_get_one_state_partition_and_settings_are_put_back(spark, feed):
    lines, _ = feed
    few = lines.where(F.col("received_at") < F.lit(dt.datetime(2025, 3, 3, 4, tzinfo=dt.timezone.utc)))
    before = dict(spark.conf.getAll)
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    closed = LS.replay_sessions(few)
    assert dict(spark.conf.getAll) == before
    root = closed.inputFiles()[0].removeprefix("file://").split("/output/")[0]
    assert [p.name for p in Path(root, "checkpoint/state/0").iterdir() if p.name.isdigit()] == ["0"]


def test_small_hours_are_stored_without_side_files_and_counted_once(spark):
    # Lines made up for the test.
    rows = [(i, dt.datetime(2025, 3, 3, 9 + i, 40, tzinfo=dt.timezone.utc), f"a  2025-03-03 {9 + i:02}:30:00") for i in range(4)]
    folder, root = fresh_dir(spark, "small_feed"), fresh_dir(spark, "small_hours")
    spark.createDataFrame(rows, "line_id long, received_at timestamp, value string").write.parquet(folder)
    lines = read_line_feed(spark, folder)
    assert replay.arrival_hours(lines, LS.SESSION_WATERMARK).inputFiles() == []  # later steps don't go back to the feed
    expected = sorted(M.sessions(M.batches(rows), GAP, SESSION_DELAY), key=repr)
    assert len(expected) == 3 and _utc(spark_rows(LS.replay_sessions(lines, root=root).select(*LS.SESSION_COLUMNS))) == expected
    written = [p for name in ("hours", "checkpoint", "output") for p in Path(root.split(":")[-1], name).rglob("*") if p.is_file()]
    assert len(written) > 12 and not [p for p in written if p.suffix == ".crc"]


def test_late_line_stays_out_of_a_session_that_is_not_late(spark):
    # Lines made up for the test: b's first line is late in its hour, the second one follows within the gap and isn't.
    rows = [(1, 10, "a  2025-03-03 10:30:00"), (2, 11, "b  2025-03-03 10:08:50"), (3, 11, "b  2025-03-03 10:09:30"), (4, 12, "a  2025-03-03 12:30:00")]
    rows = [(i, dt.datetime(2025, 3, 3, hour, 40, tzinfo=dt.timezone.utc), value) for i, hour, value in rows]
    lines = spark.createDataFrame(rows, "line_id long, received_at timestamp, value string").coalesce(1)
    expected = sorted(M.sessions(M.batches(rows), GAP, SESSION_DELAY), key=repr)
    assert [(r[0], r[3]) for r in expected] == [("a", 1), ("b", 1)]
    assert _utc(spark_rows(LS.replay_sessions(lines).select(*LS.SESSION_COLUMNS))) == expected


def test_continuous_run_lags_one_batch(spark, feed):
    lines, hourly = feed
    got = LS.replay_sessions(lines, look_ahead=False).select(*LS.SESSION_COLUMNS)
    assert _utc(spark_rows(got)) == sorted(M.sessions(hourly, GAP, SESSION_DELAY, lag=1), key=repr)


@pytest.mark.parametrize("slide", [None, "5 minutes"])
def test_windows_match_model(spark, feed, slide):
    lines, hourly = feed
    got = LS.replay_windows(lines, "10 minutes", slide)
    assert _utc(spark_rows(got)) == sorted(M.windows(hourly, TEN, FIVE if slide else TEN, TEN), key=repr)


@pytest.mark.parametrize("slide", [None, "5 minutes"])
def test_windows_are_the_same_from_several_streams_at_once(spark, feed, monkeypatch, slide):
    lines, hourly = feed
    monkeypatch.setattr(replay, "LEAST_HOURS", 2)
    got = LS.replay_windows(lines, "10 minutes", slide)
    assert len({file.split("/output/")[0] for file in got.inputFiles()}) == replay.STREAMS
    assert _utc(spark_rows(got)) == sorted(M.windows(hourly, TEN, FIVE if slide else TEN, TEN), key=repr)


def test_each_session_is_stored_under_the_batch_that_closed_it(spark, feed):
    lines, hourly = feed
    hours = [hour for hour, _ in hourly]
    expected, before = [], set()
    for i in range(1, len(hourly) + 1):  # what a longer replay adds was written after its last hour
        closed = set(M.sessions(hourly[:i], GAP, SESSION_DELAY))
        expected += [(hours[i - 1], *row) for row in closed - before]
        before = closed
    report = LS.report_watermarks(lines)
    assert _utc(spark_rows(LS.sessions_by_batch(lines))) == sorted(expected, key=repr)
    marks = M.watermarks(hourly, SESSION_DELAY)
    late = M.late_lines(hourly, GAP, SESSION_DELAY)
    got = _utc(spark_rows(report.select("batch_start", "watermark_before", "watermark_after", "late", "emitted")))
    assert sorted(got) == [
        (hour, marks[i], marks[i + 1], sum(row[3] == hour for row in late), sum(row[0] == hour for row in expected))
        for i, hour in enumerate(hours)
    ]


def test_each_batch_is_written_by_itself_with_the_watermark_spark_used(spark, feed):
    lines, hourly = feed
    root = fresh_dir(spark, "by_batch")
    stored = LS.sessions_by_batch(lines, root)
    folders = {file.split("/")[-2] for file in stored.inputFiles()}
    assert len(folders) == stored.select("batch_start").distinct().count() > 5
    used = [r.watermark.replace(tzinfo=dt.timezone.utc) for r in replay.used_watermarks(spark, root).orderBy("batch").collect()]
    assert used == M.watermarks(hourly, SESSION_DELAY)


def test_short_and_empty_feeds(spark, feed):
    lines, hourly = feed
    first = lines.where(F.col("received_at") < F.lit(hourly[0][0] + dt.timedelta(hours=1)))
    for stop_after in (None, 0, 1):
        got = LS.replay_sessions(first, stop_after=stop_after).select(*LS.SESSION_COLUMNS)
        assert _utc(spark_rows(got)) == sorted(M.sessions(hourly[:1], GAP, SESSION_DELAY), key=repr)
    folder = fresh_dir(spark, "empty_feed")
    lines.limit(0).write.parquet(f"{folder}/line_feed.parquet")
    for job in (
        LS.line_sessions_stream,
        LS.line_sessions_restart,
        LS.line_sessions_continuous,
        LS.line_sessions_live,
        LS.stream_tumbling_counts,
        LS.session_batches_sink,
        LS.watermark_report,
        LS.late_lines,
        LS.stream_line_parse,
        LS.quarantined_lines,
    ):
        assert job(spark, folder).collect() == []


@pytest.mark.parametrize("value", [-5, 3, 4, 10, 11, 40])
def test_binary_search_finds_the_first_mark_reached(spark, value):
    marks = np.array([3, 3, 4, 10, 10, 10, 12, 40])
    assert spark.range(1).select(replay.first_reaching(marks, F.lit(value))).first()[0] == np.searchsorted(marks, value)


def test_landing_goes_on_where_it_stopped(spark, sf0001):
    lines = read_line_feed(spark, f"{sf0001}/line_feed.parquet")
    root, folder = fresh_dir(spark, "landed"), fresh_dir(spark, "arriving")
    for half in (0, 1):
        lines.where(F.col("line_id") % 2 == half).write.mode("append").parquet(folder)
        landed = LS.land_lines(spark, folder, root)
    expected = [(r[0], M.parse_line(r[2])[1] is None) for r in lines.collect()]
    assert sorted((r.line_id, r.rejected) for r in landed.collect()) == sorted(expected)


def test_late_lines_match_model(spark, sf0001):
    lines = read_line_feed(spark, f"{sf0001}/line_feed.parquet").collect()
    hourly = M.batches([(r[0], r[1].replace(tzinfo=dt.timezone.utc), r[2]) for r in lines])
    assert _utc(spark_rows(LS.late_lines(spark, sf0001))) == sorted(M.late_lines(hourly, GAP, SESSION_DELAY), key=repr)


def test_live_run_closes_sessions_as_the_watermark_passes(spark, sf0001):
    lines = read_line_feed(spark, f"{sf0001}/line_feed.parquet")
    parts: list[list] = [[] for _ in range(LS.LIVE_PARTS)]
    for row in lines.withColumn("part", LS.arrival_part(lines, LS.LIVE_PARTS)).collect():
        key, time = M.parse_line(row.value)
        if time is not None:
            parts[row.part].append((row.line_id, key, time))
    live = LS.line_sessions_live(spark, sf0001, trigger="1 second")
    expected = M.sessions([(None, part) for part in parts], GAP, SESSION_DELAY)
    assert len(expected) > 50 and _utc(spark_rows(live)) == sorted(expected, key=repr)


def test_last_seen_from_text_files_arriving_in_turn(spark):
    # Lines made up for the test: two good keys, a repeat, and three malformed lines.
    files = [["a  2024-01-01 10:00:00", "b  2024-01-01 09:00:00.5", "no separator"], ["a  2024-01-01 08:00:00", "a  x", "", "b  2024-01-01T09:00:00.5"]]
    folder, root = fresh_dir(spark, "text_files"), fresh_dir(spark, "last_seen")
    for lines in files:
        spark.createDataFrame([(line,) for line in lines], "value string").write.mode("append").text(folder)
        got = LS.last_seen_from_text(spark, folder, root)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert _utc(spark_rows(got)) == [("a", day.replace(hour=10), 2), ("b", day.replace(hour=9, microsecond=500_000), 2)]
