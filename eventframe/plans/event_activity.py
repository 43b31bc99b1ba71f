"""Jobs on how clients behave over time: their sessions event by event, across sources, and their return.

They read the event log, and some of them the line feed and the device times
beside it.  Times are valid as defined in :mod:`eventframe.functions.timeparse`
and read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.functions.timeparse import from_micros, micros, utc_date
from eventframe.operators.concurrency import peak_open
from eventframe.operators.local_time import known_zones, wall_clock_to_instant
from eventframe.operators.numbering import write_pages
from eventframe.operators.sessions import join_slices, label_events, time_slices
from eventframe.plans.event_log import SESSION_GAP_SECONDS, event_sessions, log_events
from eventframe.plans.line_feed import good_lines
from eventframe.plans.local_times import read_local_times
from eventframe.workspace import fresh_dir


def events_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its 5-minute-gap session and its place there, for path and funnel analysis."""
    labelled = label_events(log_events(spark, data_dir), "event_id", "event_time", SESSION_GAP_SECONDS)
    return labelled.select("event_id", "event_time", "window_start", "session_no", "position")


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of sessions open at once in each UTC hour, to plan capacity."""
    return peak_open(event_sessions(spark, data_dir))


def key_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the keys first seen on each UTC day, how many are active again on each later day.

    A key's active days are bits, 64 days to a number, so a busy key is down to a
    few numbers before anything is shuffled.
    """
    day = F.datediff(utc_date("event_time"), F.lit("1970-01-01").cast("date"))
    days = (
        log_events(spark, data_dir)
        .where("event_id is not null")
        .select("event_id", F.floor(day / 64).alias("block"), F.pmod(day, F.lit(64)).alias("bit"))
        .groupBy("event_id", "block")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .select("event_id", F.expr("explode(transform(filter(sequence(0, 63), i -> getbit(bits, i) = 1), i -> int(64 * block + i)))").alias("day"))
    )
    first = F.min("day").over(Window.partitionBy("event_id"))
    counts = (
        days.withColumn("first", first)
        .groupBy("first", (F.col("day") - F.col("first")).alias("days_later"))
        .agg(F.count("*").alias("active_keys"))
    )
    cohort = F.max("active_keys").over(Window.partitionBy("first"))  # all its keys are active on day 0
    return counts.select(
        F.date_from_unix_date("first").alias("first_day"), "days_later", "active_keys", (F.col("active_keys") / cohort).alias("share")
    )


def session_page_index(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """Where each page of all sessions starts, largest sessions first.

    The sessions are written as a table of numbered pages, from which
    :func:`eventframe.operators.numbering.read_page` opens any page by itself.
    """
    path = fresh_dir(spark, "session_pages")
    order = [F.desc("n"), F.asc("window_start"), F.asc_nulls_first("event_id")]
    write_pages(event_sessions(spark, data_dir), order, page_size, path)
    first = F.min(F.struct("position", "event_id", "window_start", "n")).alias("first")
    pages = spark.read.parquet(path).groupBy("page").agg(first, F.count("*").alias("sessions"))
    return pages.select("page", "first.event_id", "first.window_start", "first.n", "sessions")


def cross_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute-gap sessions of each client over the event log, the line feed and the device times together."""
    instant = wall_clock_to_instant("local_time", "zone")
    sources = {
        "log_events": log_events(spark, data_dir).select(F.col("event_id").alias("client_key"), "event_time"),
        "line_events": good_lines(spark, data_dir).select(F.col("session_id").alias("client_key"), "event_time"),
        "device_events": read_local_times(spark, data_dir).select(F.col("event_key").alias("client_key"), instant.alias("event_time")),
    }
    pieces = None
    for name, events in sources.items():
        slices = time_slices(events, "client_key", "event_time", SESSION_GAP_SECONDS)
        counts = [(F.col("n") if other == name else F.lit(0).cast("long")).alias(other) for other in sources]
        own = slices.select("client_key", "_first", "_last", *counts)
        pieces = own if pieces is None else pieces.unionByName(own)
    return join_slices(pieces, "client_key", SESSION_GAP_SECONDS, list(sources))


def local_clock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and clients by time zone, local weekday (1 is Monday) and hour.

    A client's zone is the most frequent one of its device times, ties to the
    first by name.  Events of clients without a zone are counted together.
    """
    zones = read_local_times(spark, data_dir).where(F.col("event_key").isNotNull() & F.col("zone").isin(*known_zones()))
    homes = (
        zones.groupBy("event_key", "zone")
        .agg(F.count("*").alias("n"))
        .groupBy("event_key")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "zone"))["zone"].alias("zone"))
    )
    events = log_events(spark, data_dir).join(homes, F.col("event_id") == F.col("event_key"), "left")
    clock = F.convert_timezone(F.lit("UTC"), "zone", from_micros(micros("event_time"), zone_free=True))
    return (
        events.select("event_id", "zone", (F.weekday(clock) + 1).alias("weekday"), F.hour(clock).alias("hour"))
        .groupBy("zone", "weekday", "hour", "event_id")
        .agg(F.count("*").alias("n"))
        .groupBy("zone", "weekday", "hour")
        .agg(F.sum("n").alias("n"), F.count("event_id").alias("clients"))
    )
