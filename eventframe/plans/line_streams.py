"""Streaming jobs over the line feed.

Jobs whose result depends on when lines arrive replay the stored feed, one
micro-batch per UTC hour of arrival (see :mod:`eventframe.streaming.replay`).
Each stream has a checkpoint and a Parquet sink of its own.  Jobs that only land lines take the feed in a few large batches.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.functions.lines import parse_line_columns
from eventframe.operators.sessions import overlapping_session_pairs
from eventframe.plans.line_feed import line_session_counts_batch
from eventframe.sources.event_log import read_line_feed
from eventframe.streaming.line_stream import (
    parse_line_stream,
    read_line_stream,
    read_text_stream,
    session_count_stream,
    start_parquet_sink,
)
from eventframe.streaming.replay import (
    arrival_hour,
    arrival_hours,
    first_reaching,
    run_all_to_end,
    run_to_end,
    stage_hours,
    staged_events,
    stretches,
    used_watermarks,
    valid_time,
)
from eventframe.workspace import fresh_dir, read_written

SESSION_GAP = "60 seconds"
SESSION_WATERMARK = "20 minutes"
WINDOW_WATERMARK = "10 minutes"
SESSION_COLUMNS = ["session_id", "window_start", "window_end", "n"]
LIVE_PARTS = 4


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_feed(spark, f"{data_dir}/line_feed.parquet")


def _feed_files(data_dir: str) -> str:
    """The feed's path for a stream.  As a pattern it may name a folder or a single file."""
    return f"{data_dir}/line_feed.parque[t]"


def replay_sessions(
    lines: DataFrame, look_ahead: bool = True, stop_after: int | None = None, by_batch: bool = False, root: str | None = None
) -> DataFrame:
    """Closed sessions of an hourly replay of ``lines``, with ``last_hour``, the latest arrival hour of their lines.

    With ``stop_after`` the stream ends after that many hours.  The other hours
    arrive then, and the stream is started again from its checkpoint.  With
    ``by_batch`` the stream stores each session under ``batch_start``, the hour
    whose micro-batch closes it.  ``root`` is a new folder for the run.
    """
    spark = lines.sparkSession
    root = root or fresh_dir(spark, "line_sessions")
    hours = arrival_hours(lines, SESSION_WATERMARK)
    legs = [hours]
    if stop_after:
        # Numbers go up by one, to leave room for the markers that come before a leg's first hour.
        later = hours.where(F.col("batch") > stop_after).withColumn("batch", F.col("batch") + 1)
        legs = [hours.where(F.col("batch") <= stop_after), later]
    for leg in legs:
        files = stage_hours(lines, leg, f"{root}/hours", look_ahead)
        sessions = (
            staged_events(spark, f"{root}/hours", files, SESSION_WATERMARK)
            .groupBy("session_id", F.session_window("event_time", SESSION_GAP).alias("w"))
            .agg(F.count("*").alias("n"), F.max("batch_start").alias("last_hour"))
            .selectExpr("session_id", "w.start window_start", "w.end window_end", "n", "last_hour")
        )
        if by_batch:
            sessions = sessions.withColumn("batch_start", _closing_hour(hours))
        closed = run_to_end(spark, sessions, root, files, look_ahead, "batch_start" if by_batch else None)
    return closed


def _closing_hour(hours: DataFrame) -> Column:
    """The first hour, from the one of a session's latest line on, whose watermark reaches the session's end."""
    marks = hours.orderBy("batch_start").select(F.unix_micros("batch_start"), F.unix_micros("watermark_after")).collect()  # a row per hour
    starts, after = np.array(marks, dtype=np.int64).reshape(-1, 2).T
    reached = F.get(F.lit(starts), first_reaching(after, F.unix_micros("window_end")))
    return F.greatest(F.timestamp_micros(reached), "last_hour")


def replay_windows(lines: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Final window counts per key of an hourly replay of ``lines``.

    Long feeds are replayed in stretches, by streams that run side by side.
    """
    spark = lines.sparkSession
    root = fresh_dir(spark, "line_windows")
    streams, most_files = {}, 1
    for i, (part, hours, watermark) in enumerate(stretches(lines, arrival_hours(lines, WINDOW_WATERMARK), size)):
        files = stage_hours(part, hours, f"{root}/{i}/hours")
        counts = (
            staged_events(spark, f"{root}/{i}/hours", files, WINDOW_WATERMARK)
            .groupBy("session_id", F.window("event_time", size, slide).alias("w"))
            .agg(F.count("*").alias("n"))
            .select("session_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
        )
        streams[f"{root}/{i}"] = counts if watermark is None else counts.where(F.col("window_end") > watermark)
        most_files = max(most_files, files)
    return reduce(DataFrame.unionByName, run_all_to_end(spark, streams, most_files))


def line_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-second-gap sessions per key behind a 20-minute watermark, each written once when closed."""
    return replay_sessions(_feed(spark, data_dir)).select(*SESSION_COLUMNS)


def line_sessions_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sessions from a run that is stopped midway and continued from its checkpoint."""
    lines = _feed(spark, data_dir)
    hours = lines.select(arrival_hour()).distinct().count()
    return replay_sessions(lines, stop_after=hours // 2).select(*SESSION_COLUMNS)


def line_sessions_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions as a live stream closes them: each batch works with the watermark of the batch before it."""
    return replay_sessions(_feed(spark, data_dir), look_ahead=False).select(*SESSION_COLUMNS)


def stream_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 10-minute tumbling counts per key from the line stream."""
    return replay_windows(_feed(spark, data_dir), "10 minutes")


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts per key from the line stream, in 10-minute windows every 5 minutes."""
    return replay_windows(_feed(spark, data_dir), "10 minutes", "5 minutes")


def land_lines(spark: SparkSession, folder: str, root: str, files: int | None = None) -> DataFrame:
    """Stream the line files of ``folder`` into a table below ``root``, good lines and malformed ones apart.

    Takes what has arrived since the last call with the same ``root``, then
    stops.  Each line is written once, under ``rejected=false`` with its key and
    time, or under ``rejected=true`` with the reason.
    """
    stream = parse_line_stream(read_line_stream(spark, folder, files)).withColumn("rejected", F.col("reason").isNotNull())
    start_parquet_sink(
        stream, f"{root}/output", f"{root}/checkpoint", available_now=True, partition_by="rejected"
    ).awaitTermination()
    return read_written(spark, stream.schema, f"{root}/output")


def stream_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed landed as a typed table: one row per line with a key and a valid time.

    The same stream sets malformed lines aside, see :func:`quarantined_lines`.
    """
    landed = land_lines(spark, _feed_files(data_dir), fresh_dir(spark, "line_parse"))
    return landed.where("not rejected").select("line_id", "received_at", "session_id", "event_time")


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the parsing stream: malformed lines as received, with their reason."""
    landed = land_lines(spark, _feed_files(data_dir), fresh_dir(spark, "line_parse"))
    return landed.where("rejected").select("line_id", "received_at", "value", "reason")


def sessions_by_batch(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Closed sessions tagged with ``batch_start``, the arrival hour after which they were written.

    The stream writes each micro-batch as a partition of its own while it runs.
    """
    return replay_sessions(lines, by_batch=True, root=root).select("batch_start", *SESSION_COLUMNS)


def session_batches_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sessions, stored by the batch after which they were written."""
    return sessions_by_batch(_feed(spark, data_dir))


def last_seen_from_text(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Each key's latest event time and number of events, from the plain text log files of ``folder``.

    Takes the files that have arrived since the last call with the same
    ``root``.  The stream lands each valid line there once, and the table is
    summed up from all of them, so neither the order of files nor a restart
    changes it.  Malformed lines are ignored.
    """
    events = read_text_stream(spark, folder).select(
        parse_line_columns("value")["session_id"].alias("session_id"), valid_time().alias("event_time")
    )
    start_parquet_sink(
        events.where("event_time is not null"), f"{root}/output", f"{root}/checkpoint", available_now=True
    ).awaitTermination()
    landed = spark.read.schema("session_id string, event_time timestamp").parquet(f"{root}/output")
    return landed.groupBy("session_id").agg(F.max("event_time").alias("last_seen"), F.count("*").alias("n"))


def _late(lines: DataFrame, hours: DataFrame) -> DataFrame:
    """Valid lines whose session would have ended by the watermark in force when they arrived."""
    timed = lines.withColumns({"batch_start": arrival_hour(), "event_time": valid_time()})
    return timed.join(hours.select("batch_start", "watermark_before"), "batch_start").where(
        F.col("event_time") + F.expr(f"interval {SESSION_GAP}") <= F.col("watermark_before")
    )


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines dropped as late, with their batch and the watermark they missed, landed by a stream."""
    root = fresh_dir(spark, "late_lines")
    hours = arrival_hours(_feed(spark, data_dir), SESSION_WATERMARK)
    stream = _late(read_line_stream(spark, _feed_files(data_dir)), hours)
    # The key needs no watermark here: each line is judged by the hour it came in.
    keyed = stream.withColumn("session_id", F.substring_index("value", "  ", 1)).select(
        "line_id", "session_id", "event_time", "batch_start", F.col("watermark_before").alias("watermark")
    )
    start_parquet_sink(keyed, f"{root}/output", f"{root}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(keyed.schema).parquet(f"{root}/output")


def report_watermarks(lines: DataFrame) -> DataFrame:
    """Per micro-batch: lines, bad and late lines, watermarks before and after, sessions written.

    The watermarks are those that Spark reports to have used.
    """
    spark = lines.sparkSession
    root = fresh_dir(spark, "line_sessions")
    hours = arrival_hours(lines, SESSION_WATERMARK)
    emitted = sessions_by_batch(lines, root).groupBy("batch_start").agg(F.count("*").alias("emitted"))
    late = _late(lines, hours).groupBy("batch_start").agg(F.count("*").alias("late"))
    # Batch 0 holds only the marker of the first hour.
    before = F.lag("watermark").over(Window.orderBy("batch")).alias("watermark_before")
    used = used_watermarks(spark, root).select("batch", before, F.col("watermark").alias("watermark_after"))
    return (
        hours.drop("watermark_before", "watermark_after")
        .join(used, "batch")
        .join(late, "batch_start", "left")
        .join(emitted, "batch_start", "left")
        .fillna(0, ["late", "emitted"])
        .select("batch_start", "lines", "bad", "late", "watermark_before", "watermark_after", "emitted")
    )


def watermark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, late lines, watermarks and written sessions of every arrival hour."""
    return report_watermarks(_feed(spark, data_dir))


def late_session_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of written sessions of one key where the later one starts inside the earlier one.

    Such pairs arise when a line behind the watermark but not late opens a new
    session overlapping one already written.  The pairs come from a join on key
    and hour bucket, never from pairing all sessions of a key.
    """
    return overlapping_session_pairs(line_sessions_stream(spark, data_dir), "session_id")


def stream_vs_batch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that differ between the stream and the batch sessionization, with their side."""
    stream = line_sessions_stream(spark, data_dir).withColumn("side", F.lit("stream_only"))
    batch = line_session_counts_batch(spark, data_dir).select(*SESSION_COLUMNS).withColumn("side", F.lit("batch_only"))
    both = stream.unionByName(batch).groupBy(*SESSION_COLUMNS).agg(F.count("*").alias("sides"), F.first("side").alias("side"))
    return both.where("sides = 1").select("side", *SESSION_COLUMNS)


def arrival_part(lines: DataFrame, parts: int) -> Column:
    """Which of ``parts`` about equal spans of arrival a line belongs to, from 0."""
    moments = F.percentile_approx(F.unix_micros("received_at"), [i / parts for i in range(1, parts)])
    ends = lines.agg(moments).first()[0] or []
    return sum(((F.unix_micros("received_at") > end).cast("int") for end in ends), F.lit(0))


def line_sessions_live(spark: SparkSession, data_dir: str, trigger: str = "5 seconds") -> DataFrame:
    """Sessionize lines as they arrive, on a 5-second processing-time trigger.

    The feed is landed in :data:`LIVE_PARTS` parts, in order of arrival, while the
    query runs.  Sessions still open at the end are not written.
    """
    root = fresh_dir(spark, "line_sessions_live")
    lines = _feed(spark, data_dir)
    part = arrival_part(lines, LIVE_PARTS)
    lines.limit(0).write.parquet(f"{root}/landing")
    query = start_parquet_sink(
        session_count_stream(read_line_stream(spark, f"{root}/landing"), SESSION_GAP, SESSION_WATERMARK),
        f"{root}/sessions",
        f"{root}/checkpoint",
        processing_time=trigger,
    )
    try:
        for i in range(LIVE_PARTS):
            lines.where(part == i).write.mode("append").parquet(f"{root}/landing")
            query.processAllAvailable()
    finally:
        query.stop()
    return read_written(spark, "session_id string, window_start timestamp, window_end timestamp, n long", f"{root}/sessions")
