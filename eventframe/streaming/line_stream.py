"""Structured Streaming pieces for the raw line feed.

Lines are read from a folder of Parquet files under an explicit schema, parsed
with the same column expressions as the batch jobs, and aggregated with
Spark's own stateful operators: ``session_window`` for gap sessions and
``window`` for fixed windows, each behind ``withWatermark``.  Output goes to
the Parquet file sink, which commits each micro-batch atomically through its
metadata log and so writes every row once, also across restarts from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventframe.functions.lines import parse_line_columns
from eventframe.operators.windows import window_counts
from eventframe.sources.event_log import LINE_FEED_SCHEMA


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the line files arriving in ``folder``: ``line_id``, ``received_at``, ``value``."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the lines of plain text files arriving in ``folder``: ``value`` alone."""
    return spark.readStream.text(folder)


def parse_line_stream(lines: DataFrame) -> DataFrame:
    """Every line with ``session_id``, ``event_time`` and ``reason`` (NULL when good)."""
    parts = parse_line_columns("value")
    return lines.select(
        "line_id",
        "received_at",
        "value",
        parts["session_id"].alias("session_id"),
        parts["event_time"].alias("event_time"),
        parts["reason"].alias("reason"),
    )


def good_line_stream(lines: DataFrame) -> DataFrame:
    """Typed good lines: ``line_id``, ``received_at``, ``session_id``, ``event_time``."""
    return (
        parse_line_stream(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "received_at", "session_id", "event_time")
    )


def session_count_stream(lines: DataFrame, gap: str = "60 seconds", watermark: str = "20 minutes") -> DataFrame:
    """Events per gap session and key; in append mode each session comes out once, when closed.

    A line is late, and dropped, when its session window end (time plus gap)
    is at or before the watermark.
    """
    good = good_line_stream(lines).withWatermark("event_time", watermark)
    return (
        good.groupBy("session_id", F.session_window("event_time", gap).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("session_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )


def window_count_stream(
    lines: DataFrame, size: str, slide: str | None = None, watermark: str = "10 minutes"
) -> DataFrame:
    """Events per key and fixed window; in append mode each window comes out once, when final."""
    good = good_line_stream(lines).select("session_id", "event_time")
    return window_counts(good, "session_id", "event_time", size, slide, watermark)


def start_parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    processing_time: str | None = "0 seconds",
    available_now: bool = False,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append ``df`` to a Parquet folder with a checkpoint and start the query."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
