"""The session table that is kept up to date day by day, and pages and numbers of whole tables.

All lines and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventframe.operators.concurrency import peak_open
from eventframe.operators.numbering import number_rows, read_page, write_pages
from eventframe.operators.sessions import label_events, sessionize
from eventframe.plans.session_table import corrections, current_sessions, take_in_days
from eventframe.workspace import fresh_dir

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
SESSION = ["session_id", "window_start", "window_end", "n"]


def _feed(spark):
    """Lines of two keys over four days, a third of them up to three days late, some joining two old sessions."""
    random = np.random.default_rng(5)
    rows = []
    for i in range(900):
        event = START + dt.timedelta(seconds=int(random.integers(0, 4 * 1200)) * 72)
        late = dt.timedelta(seconds=int(random.integers(0, 3 * 86_400)) if i % 3 == 0 else 5)
        rows.append((i, event + late, f"{'ab'[i % 2]}  {event:%Y-%m-%d %H:%M:%S}"))
    rows += [(900, START, "no separator"), (901, START + dt.timedelta(days=9), "c  not a time")]
    rows += [(902, START, "d  2024-05-01 10:00:00"), (903, START + dt.timedelta(days=1), "d  2024-05-02 00:00:01")]
    # A late line joins the sessions on both sides of midnight, so nothing is left of the first day's.
    rows += [(904, START, "e  2024-05-01 23:58:30"), (905, START, "e  2024-05-02 00:00:20"), (906, START + dt.timedelta(days=2), "e  2024-05-01 23:59:25")]
    return spark.createDataFrame(rows, "line_id long, received_at timestamp, value string")


def test_corrections_lead_from_day_to_day(spark):
    lines, root = _feed(spark), fresh_dir(spark, "table")
    good = lines.selectExpr("received_at", "split(value, '  ')[0] session_id", "try_to_timestamp(get(split(value, '  '), 1)) t").where("t is not null")
    applied: Counter = Counter()
    for _ in range(9):  # a day at a time, each call picking up where the last one stopped
        take_in_days(lines, root, stop_after=1)
        log = corrections(spark, root)
        day = log.agg(F.max("published_on")).first()[0]
        for row in log.where(F.col("published_on") == day).collect() if applied.get(day) is None else []:
            applied[tuple(row[c] for c in SESSION)] += 1 if row.action == "add" else -1
        applied[day] = 0
        arrived = good.where(F.col("received_at") < F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)))
        whole = Counter(tuple(r) for r in sessionize(arrived, "session_id", "t", 60).select(*SESSION).collect())
        assert Counter(tuple(r) for r in current_sessions(spark, root).select(*SESSION).collect()) == whole
        assert +applied == whole and min(applied.values()) >= 0
    assert log.where("action = 'withdraw'").count() > 20


def _labelled(events, gap_seconds):
    """Key, time, session start, session number and place of each event, in plain Python."""
    rows = []
    for key in {k for k, _ in events}:
        session = position = 0
        last = start = None
        for time in sorted(t for k, t in events if k == key and t is not None):
            if last is None or time - last > dt.timedelta(seconds=gap_seconds):
                session, position, start = session + 1, 0, time
            position, last = position + 1, time
            rows.append((key, time, start, session, position))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("gap", "bucket"), [(20, 3600), (20, 60), (20, 7), (200, 60)])
def test_events_are_labelled_across_buckets(spark, gap, bucket):
    random = np.random.default_rng(6)
    events = [(k, START + dt.timedelta(seconds=int(s))) for k in ("a", None, "") for s in random.integers(0, 3000, 150)]
    events += [("a", None), ("no time", None), ("once", START), *[("twice", START + dt.timedelta(seconds=59))] * 2]
    events += [("at the gap", START + dt.timedelta(seconds=i * gap)) for i in range(9)]
    frame = spark.createDataFrame(events, "key string, t timestamp")
    got = [tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in label_events(frame, "key", "t", gap, bucket).collect()]
    assert sorted(got, key=repr) == _labelled(events, gap)
    assert label_events(frame.limit(0), "key", "t", gap, bucket).collect() == []
    wall = frame.select("key", F.col("t").cast("timestamp_ntz").alias("t"))
    got = [tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in label_events(wall, "key", "t", gap, bucket).collect()]
    assert sorted(got, key=repr) == _labelled(events, gap)


def test_events_are_shuffled_once_to_label_them(spark):
    path = fresh_dir(spark, "events")
    spark.range(2000).selectExpr("string(id % 9) key", "timestamp_seconds(id * 70) t").write.parquet(path)
    labelled = label_events(spark.read.parquet(path), "key", "t", 300)
    assert len(labelled.collect()) == 2000
    plan = labelled._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


def test_peak_counts_spans_that_last_for_hours(spark):
    def at(minutes: float) -> dt.datetime:
        return START + dt.timedelta(minutes=minutes)

    spans = spark.createDataFrame(
        [(at(10), at(200)), (at(20), at(30)), (at(30), at(40)), (at(60), at(61)), (at(300), at(300))], "window_start timestamp, window_end timestamp"
    )
    got = [(r.hour_start.hour, r.peak_open, r.peak_at.replace(tzinfo=dt.timezone.utc)) for r in peak_open(spans).orderBy("hour_start").collect()]
    assert got == [(0, 2, at(20)), (1, 2, at(60)), (2, 1, at(120)), (3, 1, at(180))]


def test_numbers_are_gapless_in_every_group(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 'hot', string(id % 7)) g", "id % 100 v", "id")
    got = number_rows(rows, [F.desc("v"), "id"], ["g"]).collect()
    for group in {r.g for r in got}:
        own = sorted((r for r in got if r.g == group), key=lambda r: (-r.v, r.id))
        assert [r.place for r in own] == list(range(len(own))) and {r.total for r in own} == {len(own)}


@pytest.mark.parametrize("size", [1, 7])
def test_a_page_opens_by_itself(spark, monkeypatch, size):
    monkeypatch.setattr("eventframe.operators.numbering.PAGES_PER_FOLDER", 20)
    path = fresh_dir(spark, "pages")
    write_pages(spark.range(500).withColumn("key", F.xxhash64("id")), ["key"], size, path)
    expected = [r.id for r in spark.range(500).orderBy(F.xxhash64("id")).collect()]
    for page in (1, 20, 500 // size, 500 // size + 1, 900):
        got = read_page(spark, path, page)
        assert [r.id for r in got.orderBy("position").collect()] == expected[(page - 1) * size : page * size]
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert f"PartitionFilters: [isnotnull(folder#" in plan and f"= {page // 20})]" in plan
