"""Jobs over the raw text event log (``event_log``: ``event_id``, ``time_received``).

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame.  Times are valid as defined in :mod:`eventframe.functions.timeparse`
and read as UTC; ``event_id`` is compared exactly as stored and NULL forms one
key of its own.  Jobs that write tables put them under the cluster's shared
folder (see :mod:`eventframe.workspace`) unless given an output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.functions.timeparse import MICROS_PER_SECOND, floor_to, parse_utc_time, seconds_between, utc_date
from eventframe.operators.heavy_hitters import heavy_keys
from eventframe.operators.sessions import join_slices, previous_event_gaps, sessionize, slice_start, time_slices
from eventframe.operators.windows import sliding_counts as _sliding
from eventframe.operators.windows import tumbling_counts as _tumbling
from eventframe.sources.event_log import read_event_log, valid_events, with_event_time
from eventframe.workspace import fresh_dir

SESSION_GAP_SECONDS = 300


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the event log with their parsed ``event_time``."""
    return valid_events(read_event_log(spark, f"{data_dir}/event_log.parquet")).select("event_id", "event_time")


def event_sessions(spark: SparkSession, data_dir: str, distinct_rows: bool = False) -> DataFrame:
    """5-minute-gap sessions of the event log: ``event_id``, bounds and ``n``."""
    raw = read_event_log(spark, f"{data_dir}/event_log.parquet")
    if distinct_rows:
        raw = raw.dropDuplicates(["event_id", "time_received"])
    ev = valid_events(raw).select("event_id", "event_time")
    if distinct_rows:
        # Dropping repeats scatters the events of a slice over all tasks, where hardly any can be summed up before the
        # next shuffle.  Bare events take less room in it than sums of one event each.
        ev = ev.repartition("event_id", slice_start("event_time", SESSION_GAP_SECONDS))
    return sessionize(ev, "event_id", "event_time", SESSION_GAP_SECONDS)


def event_log_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event-log row under the explicit text schema, plus its parsed time."""
    return with_event_time(read_event_log(spark, f"{data_dir}/event_log.parquet"))


def event_log_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows as a table partitioned by UTC event date; set bad rows aside.

    The typed table goes to ``out_dir/events`` (partitioned by ``event_date``)
    and the rows with a NULL or invalid time to ``out_dir/rejects``.  Neither
    folder may exist.  Returns the typed table as read back.
    """
    out = out_dir or fresh_dir(spark, "event_log_normalize")
    typed = with_event_time(read_event_log(spark, f"{data_dir}/event_log.parquet"))
    good = typed.where(F.col("event_time").isNotNull()).select(
        "event_id", "event_time", utc_date("event_time").alias("event_date")
    )
    # Rebalancing gives a date folder few files and still splits a busy date over several tasks.
    good.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{out}/events")
    typed.where(F.col("event_time").isNull()).select("event_id", "time_received").write.parquet(f"{out}/rejects")
    columns = "event_id string, event_time timestamp, event_date date"  # nothing to infer them from if no row is valid
    return spark.read.schema(columns).parquet(f"{out}/events")


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary: missing keys and times, bad times, repeats, keys."""
    raw = read_event_log(spark, f"{data_dir}/event_log.parquet")
    t = parse_utc_time("time_received")
    # Per distinct row: how often it occurs.  The shuffle on the two text
    # columns is partially combined on the map side, so repeats of a hot row
    # never pile up in one task.
    rows = raw.groupBy("event_id", "time_received").agg(F.count(F.lit(1)).alias("_m"))
    summary = rows.agg(
        F.sum("_m").alias("rows"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("_m"))).alias("null_keys"),
        F.sum(F.when(F.col("time_received").isNull(), F.col("_m"))).alias("null_times"),
        F.sum(F.when(F.col("time_received").isNotNull() & t.isNull(), F.col("_m"))).alias("bad_times"),
        F.sum(F.when(t.isNotNull(), F.col("_m"))).alias("valid_rows"),
        (F.sum("_m") - F.count(F.lit(1))).alias("repeated_rows"),
        # Distinct keys of the distinct rows: the same aggregate, one scan.
        F.countDistinct("event_id").alias("distinct_keys"),
    )
    return summary.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in summary.columns])


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key in 10-minute tumbling windows."""
    return _tumbling(log_events(spark, data_dir), "event_id", "event_time", "10 minutes")


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key in 10-minute windows starting every 5 minutes."""
    return _sliding(log_events(spark, data_dir), "event_id", "event_time", "10 minutes", "5 minutes")


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 5-minute-gap session of each key."""
    return event_sessions(spark, data_dir)


def session_counts_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts after dropping rows that repeat another row exactly."""
    return event_sessions(spark, data_dir, distinct_rows=True)


def window_report(spark: SparkSession, data_dir: str, name: str = "window_report") -> DataFrame:
    """Tumbling, sliding and session counts, written as three tables and read back.

    The tables are the catalog views ``<name>_tumbling``, ``<name>_sliding`` and
    ``<name>_session``.  Every run writes files of its own and then points the
    views to them, so a rerun replaces what readers see and never leaves them
    without a table.  The result tags each row with its ``kind``.
    """
    out = fresh_dir(spark, name)
    # The log is read once, into sums per key and 5 minutes.  All three counts add those up.
    five = SESSION_GAP_SECONDS * MICROS_PER_SECOND
    time_slices(log_events(spark, data_dir), "event_id", "event_time", SESSION_GAP_SECONDS).write.parquet(f"{out}/slices")
    slices = spark.read.parquet(f"{out}/slices")

    def ten_minutes(starts: F.Column) -> DataFrame:
        counts = slices.select("event_id", F.explode(starts).alias("start"), "n").groupBy("event_id", "start").agg(F.sum("n").alias("n"))
        end = F.timestamp_micros(F.col("start") + 2 * five)
        return counts.select("event_id", F.timestamp_micros("start").alias("window_start"), end.alias("window_end"), "n")

    start = F.col("_slice")
    kinds = {
        "tumbling": ten_minutes(F.array(start - F.pmod(start, F.lit(2 * five)))),
        "sliding": ten_minutes(F.array(start - five, start)),
        "session": join_slices(slices, "event_id", SESSION_GAP_SECONDS),
    }
    parts = []
    for kind, counts in kinds.items():
        counts.write.parquet(f"{out}/{kind}")
        spark.sql(f"CREATE OR REPLACE VIEW {name}_{kind} AS SELECT * FROM parquet.`{out}/{kind}`")
        parts.append(spark.read.schema(counts.schema).parquet(f"{out}/{kind}").select(F.lit(kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _session_seconds() -> F.Column:
    return seconds_between("window_end", "window_start")


def key_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key profile: events, sessions, largest session, mean length, first and last event."""
    s = event_sessions(spark, data_dir)
    return s.groupBy("event_id").agg(
        F.sum("n").cast("long").alias("n_events"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.max("n").alias("max_session_events"),
        F.avg(_session_seconds()).alias("mean_session_seconds"),
        F.min("window_start").alias("first_event"),
        (F.max("window_end") - F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("last_event"),
    )


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, events, largest session, mean length."""
    s = event_sessions(spark, data_dir)
    return s.groupBy(utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").cast("long").alias("events"),
        F.max("n").alias("max_events"),
        F.avg(_session_seconds()).alias("mean_seconds"),
    )


def session_pages(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 10) -> DataFrame:
    """Page ``page`` (from 1) of sessions, largest first, in a total order.

    Order: ``n`` descending, ``window_start`` ascending, ``event_id`` ascending
    with NULL first.  Sort, offset and limit fuse into one top-k that keeps
    ``page * page_size`` rows per task.
    """
    skip = (page - 1) * page_size
    s = event_sessions(spark, data_dir)
    order = [F.col("n").desc(), F.col("window_start").asc(), F.col("event_id").asc_nulls_first()]
    top = s.orderBy(*order).limit(skip + page_size)
    w = Window.orderBy(*order)
    return (
        top.withColumn("position", F.row_number().over(w).cast("long"))
        .where(F.col("position") > skip)
        .select("position", "event_id", "window_start", "window_end", "n")
    )


GAP_BUCKETS = ["zero", "to_60", "to_300", "to_600", "to_3600", "over_3600"]


def event_log_session_gaps_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the largest gap between events inside a session and the smallest that split two.

    Shows how near a key's habits come to the 5-minute session gap.
    """
    events = log_events(spark, data_dir)
    gaps = previous_event_gaps(events, "event_id", "event_time")
    gap = F.col("gap_seconds")
    return (
        events.select("event_id").distinct().unionByName(gaps, allowMissingColumns=True)  # keys with one event too
        .groupBy("event_id")
        .agg(
            F.max(F.when(gap <= SESSION_GAP_SECONDS, gap)).alias("max_inside_seconds"),
            F.min(F.when(gap > SESSION_GAP_SECONDS, gap)).alias("min_split_seconds"),
        )
    )


def gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many gaps between a key's consecutive events fall in each size bucket."""
    g = previous_event_gaps(log_events(spark, data_dir), "event_id", "event_time")
    s = F.col("gap_seconds")
    bucket = (
        F.when(s == 0, "zero")
        .when(s <= 60, "to_60")
        .when(s <= 300, "to_300")
        .when(s <= 600, "to_600")
        .when(s <= 3600, "to_3600")
        .otherwise("over_3600")
    )
    counts = g.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    labels = spark.createDataFrame([(b, i) for i, b in enumerate(GAP_BUCKETS)], "bucket string, _o int")
    # Six fixed labels: joining them keeps empty buckets with n = 0.
    return (
        F.broadcast(labels)
        .join(counts, "bucket", "left")
        .select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def _hourly(ev: DataFrame) -> DataFrame:
    start = floor_to("event_time", 3600)
    return ev.withColumn("window_start", start)


def hourly_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL keys and rows per UTC hour."""
    ev = _hourly(log_events(spark, data_dir))
    # Pre-count each (hour, key) pair: the shuffle carries at most one row per
    # pair and task, and the second step counts pairs per hour.
    pairs = ev.groupBy("window_start", "event_id").agg(F.count(F.lit(1)).alias("_m"))
    return pairs.groupBy("window_start").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.count("event_id").alias("active_keys"),
        F.sum("_m").cast("long").alias("n"),
    ).select("window_start", "window_end", "active_keys", "n")


def approx_hourly_active_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct keys per UTC hour estimated with HyperLogLog++; rows counted exactly."""
    ev = _hourly(log_events(spark, data_dir))
    return ev.groupBy("window_start").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.approx_count_distinct("event_id", rsd).cast("long").alias("approx_keys"),
        F.count(F.lit(1)).alias("n"),
    ).select("window_start", "window_end", "approx_keys", "n")


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact session count and approximate 50th, 90th and 99th percentile length."""
    s = event_sessions(spark, data_dir).select(_session_seconds().alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return s.agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "sessions",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def top_keys_daily(spark: SparkSession, data_dir: str, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` keys with most events on each UTC day, ranked.

    Ranking runs in two steps so a day is never one task: first the top ``k``
    inside each of ``spread`` hash slices of a day's keys, then the top ``k``
    of those at most ``k * spread`` candidates.
    """
    ev = log_events(spark, data_dir).where(F.col("event_id").isNotNull())
    counts = ev.groupBy(utc_date("event_time").alias("day"), "event_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("event_id").asc()]
    slice_ = F.pmod(F.xxhash64("event_id"), F.lit(spread))
    local = (
        counts.withColumn("_slice", slice_)
        .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_slice").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    return (
        local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "event_id", "n")
    )


def key_skew_report(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all valid events, with their share."""
    counts = log_events(spark, data_dir).groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()  # reuses the shuffled counts
    with_share = counts.select("event_id", "n", (F.col("n") / total).cast("double").alias("share"))
    return with_share.where(F.col("share") >= F.lit(share))


def approx_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy keys (about 1% of valid events or more) found in one bounded-memory pass."""
    return heavy_keys(log_events(spark, data_dir), "event_id", share=0.01, tolerance=0.002)


PARAMETERIZED_WINDOW_COUNTS_QUERY = """
SELECT window.start AS window_start, window.end AS window_end, count(*) AS n
FROM {events}
WHERE event_id = :p_key AND event_time >= :p_from AND event_time < :p_to
GROUP BY window(event_time, '10 minutes')
"""


def window_counts_for_key(
    spark: SparkSession, data_dir: str, key: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """10-minute counts for one key and ``[start, end)``, all bound as named parameters.

    ``start`` and ``end`` should be timezone-aware; naive values are taken as
    UTC.  The values never enter the query text, and the key and time filters
    reach the scan as pushed filters on ``event_id``.
    """
    def utc(t: dt.datetime) -> dt.datetime:
        return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t

    ev = log_events(spark, data_dir)
    return spark.sql(
        PARAMETERIZED_WINDOW_COUNTS_QUERY,
        args={"p_key": key, "p_from": utc(start), "p_to": utc(end)},
        events=ev,
    )


def parameterized_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for the hot key ``u9000000001`` over 2025-03-05 UTC."""
    return window_counts_for_key(
        spark,
        data_dir,
        "u9000000001",
        dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc),
        dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc),
    )
