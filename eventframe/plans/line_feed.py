"""Batch jobs over the raw line feed (``line_feed``: ``line_id``, ``received_at``, ``value``).

A line is ``key  time`` (two spaces); see :mod:`eventframe.functions.lines`
for how it splits and why a line is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.functions.lines import lacks_second_field
from eventframe.functions.timeparse import floor_to, seconds_between
from eventframe.operators.sessions import sessionize
from eventframe.sources.event_log import parse_lines, read_line_feed
from eventframe.workspace import fresh_dir

LINE_SESSION_GAP_SECONDS = 60
LONG_KEY_CHARS = 100
BATCH_SECONDS = 5


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with ``session_id``, ``time_text``, ``event_time`` and ``reason``."""
    return parse_lines(read_line_feed(spark, f"{data_dir}/line_feed.parquet"))


def good_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a separator and a valid time."""
    return parsed_lines(spark, data_dir).where(F.col("reason").isNull())


def parse_event_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line, writing parsed and rejected lines as two tables.

    ``out_dir`` must not exist.  Its folder ``rejected=false`` holds good lines
    and ``rejected=true`` the lines with a reason, both written in one pass.
    The result is both read back, one row per line.
    """
    out = out_dir or fresh_dir(spark, "parse_event_lines")
    lines = parsed_lines(spark, data_dir).select("line_id", "session_id", "time_text", "event_time", "reason")
    lines.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).select(lines.columns)


def bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be parsed, exactly as received, with the reason."""
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("reason").isNotNull())
        .select("line_id", "received_at", "value", "reason")
    )


def line_session_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-second-gap sessions of all good lines, no watermark: what the streaming job is checked against."""
    good = good_lines(spark, data_dir).select("session_id", "event_time")
    return sessionize(good, "session_id", "event_time", LINE_SESSION_GAP_SECONDS)


def line_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the line feed."""
    lines = parsed_lines(spark, data_dir)
    # Count per distinct text first; every other figure is a sum over texts,
    # since lines with equal text parse the same way.
    texts = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("_m"),
        F.first("reason").alias("reason"),
        F.first("session_id").alias("session_id"),
    )
    good = F.col("reason").isNull()
    return texts.agg(
        F.sum("_m").alias("lines"),
        F.sum(F.when(F.col("reason") == "no_separator", F.col("_m"))).alias("no_separator"),
        F.sum(F.when(F.col("reason") == "bad_time", F.col("_m"))).alias("bad_time"),
        F.sum(F.when(good, F.col("_m"))).alias("valid"),
        F.sum(F.when(good & (F.col("session_id") == ""), F.col("_m"))).alias("empty_key"),
        F.sum(F.when(good & (F.length("session_id") > LONG_KEY_CHARS), F.col("_m"))).alias("long_key"),
        (F.sum("_m") - F.count(F.lit(1))).alias("resent"),
    ).select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["lines", "no_separator", "bad_time", "valid", "empty_key", "long_key", "resent"]
        ]
    )


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each re-sent copy of a line, pointing to the first arrival of the same text.

    The first arrival per text is a partial-then-final ``min`` over
    ``(received_at, line_id)``, so one very common text (say the empty line)
    collapses on the map side.  Only texts that came more than once are joined
    back; adaptive execution splits that join if one text is hot.
    """
    lines = read_line_feed(spark, f"{data_dir}/line_feed.parquet")
    firsts = (
        lines.groupBy("value")
        .agg(F.min(F.struct("received_at", "line_id")).alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
    )
    return (
        lines.join(firsts, "value")
        .where(F.col("line_id") != F.col("_first.line_id"))
        .select(
            "line_id",
            "received_at",
            F.col("_first.line_id").alias("first_line_id"),
            F.col("_first.received_at").alias("first_received_at"),
        )
    )


def line_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: good lines, mean and max lag of arrival behind event time."""
    good = good_lines(spark, data_dir)
    lag = seconds_between("received_at", "event_time")
    return (
        good.select(floor_to("received_at", 3600).alias("batch_start"), lag.alias("_lag"))
        .groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_lag").alias("mean_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("_lag") > 1200, 1)).alias("over_20m"),
        )
    )


def admit_batches(lines: DataFrame, seconds: int = BATCH_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into those of good batches and a report on refused ones.

    A batch is what arrived within ``seconds``.  One line without a second field
    refuses all of it, so no batch is loaded in part.  The lines come with their
    ``batch_start``.  The report has a row per refused batch: ``batch_start``,
    ``bad_lines``, and ``line_id`` and ``value`` of the first line that refused it.
    """
    dated = lines.withColumn("batch_start", floor_to("received_at", seconds))
    cause = F.min(F.struct("line_id", "value")).alias("_cause")
    refused = dated.where(lacks_second_field("value")).groupBy("batch_start").agg(F.count("*").alias("bad_lines"), cause)
    report = refused.select("batch_start", "bad_lines", "_cause.line_id", "_cause.value")
    return dated.join(refused.select("batch_start"), "batch_start", "left_anti"), report


def strict_line_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load lines under strict parsing, in whole 5-second batches or not at all.

    ``out_dir`` must not exist.  Its folder ``loaded`` holds the lines of good
    batches and ``refused`` the report on the others.  Returns the loaded lines.
    An invalid time refuses nothing and is NULL.
    """
    out = out_dir or fresh_dir(spark, "strict_line_batches")
    admitted, report = admit_batches(read_line_feed(spark, f"{data_dir}/line_feed.parquet"))
    report.write.parquet(f"{out}/refused")
    loaded = parse_lines(admitted).select("line_id", "batch_start", "session_id", "event_time")
    loaded.write.parquet(f"{out}/loaded")
    return spark.read.schema(loaded.schema).parquet(f"{out}/loaded")
