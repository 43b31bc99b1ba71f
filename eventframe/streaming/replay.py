"""Replay a stored line feed as a stream, one micro-batch per hour of arrival.

:func:`stage_hours` writes the feed as files that a stream takes up hour by
hour; Spark runs through them in a single streaming query.

Spark learns the latest event time of a batch only after it has processed the
batch.  A stored feed is known in full, so each hour's files can also carry a
marker row with the latest event time of the hour after it.  The watermark
then already covers an hour while that hour is processed, and its sessions close
in the same batch.  A live stream has no such markers; its sessions close one
batch later.

A stored feed can also be replayed by several streams at once where a stream's
state at any hour follows from a few lines before it, as with fixed windows (see
:func:`stretches`).
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventframe.functions.lines import parse_line_columns
from eventframe.workspace import read_written

STAGED_SCHEMA = "line_id long, received_at timestamp, value string, marker timestamp"
LINES_PER_FILE = 25_000  # of an hour's lines, what one task takes
STREAMS = 4  # that replay stretches of a feed side by side, if each gets this many hours:
LEAST_HOURS = 24
MOST_BATCHES = 100_000  # whose progress is kept during a run, about eleven years of hours

# On a local or mounted disk, Spark and Hadoop start several system processes for every file they write, half of them for
# a checksum file beside it.  An hour's files are so small that this takes longer than their lines.  Parquet files and the
# stored state hold checksums of their own.
LOCAL_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def arrival_hour(received_at: str = "received_at"):
    """The UTC hour in which a line arrived."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(received_at) / 3600) * 3600)


def valid_time():
    """A line's event time, null for a malformed line."""
    return parse_line_columns("value")["event_time"]


def arrival_hours(lines: DataFrame, delay: str) -> DataFrame:
    """One row per arrival hour: its number from 1, lines, malformed lines, latest event time so far, and the watermark before and after it.

    The feed is read for it once, here; the few rows are kept in the session's checkpoint folder.
    """
    hours = lines.groupBy(arrival_hour().alias("batch_start")).agg(
        F.count("*").alias("lines"), F.count_if(valid_time().isNull()).alias("bad"), F.max(valid_time()).alias("latest")
    )
    in_order = Window.orderBy("batch_start")  # a row per hour
    so_far = F.date_trunc("millisecond", "latest") - F.expr(f"interval {delay}")
    start = F.timestamp_seconds(F.lit(0))
    return (
        hours.withColumns({"batch": F.row_number().over(in_order), "latest": F.max("latest").over(in_order)})
        .withColumn("watermark_after", F.greatest(so_far, start))
        .withColumn("watermark_before", F.coalesce(F.lag("watermark_after").over(in_order), start))
        .checkpoint()
    )


def stretches(lines: DataFrame, hours: DataFrame, size: str) -> Iterator[tuple[DataFrame, DataFrame, Column | None]]:
    """Cut a feed into stretches of arrival hours whose windows of ``size`` can be counted side by side.

    Yields the lines and hours of each stretch and the watermark at its start
    (None for the first).  A stretch has the windows that end after that watermark
    and close by its last hour.  Lines of earlier hours that may belong to them come
    first, moved to the last hour before the stretch.
    """
    count = hours.count()
    length = max(LEAST_HOURS, -(-count // STREAMS))
    cut = (F.col("batch") % length == 0) & (F.col("batch") < count)
    cuts = hours.where(cut).select("batch", F.unix_micros("batch_start"), F.unix_micros("watermark_after")).orderBy("batch").collect()
    ends = [batch for batch, _, _ in cuts] + [count]
    yield lines, hours.where(F.col("batch") <= ends[0]), None
    for (batch, start, mark), end in zip(cuts, ends[1:], strict=True):
        hour, watermark = F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(mark))
        earlier = F.col("received_at") < hour + F.expr("interval 1 hour")
        needed = lines.where(~earlier | (earlier & (valid_time() + F.expr(f"interval {size}") > watermark)))
        yield needed.withColumn("received_at", F.greatest("received_at", hour)), hours.where(F.col("batch").between(batch, end)), watermark


def stage_hours(lines: DataFrame, hours: DataFrame, folder: str, look_ahead: bool = True) -> int:
    """Write the feed below ``folder`` in files that a stream takes up in order of arrival hour.

    Returns the number of files per hour, which grows with the busiest hour.
    With ``look_ahead`` every hour's files hold the marker for the next one.
    The folder must be on a file system that lets modification times be set,
    as HDFS and local disks do, because a stream takes files in that order.
    """
    spark = lines.sparkSession
    first, busiest = hours.agg(F.min("batch"), F.max("lines")).first()
    files = 1 + (busiest or 0) // LINES_PER_FILE
    marker = F.col("latest") if look_ahead else F.lit(None).cast("timestamp")
    later = hours.select((F.col("batch") - 1).alias("batch"), marker.alias("marker"))
    last = hours.agg(F.max("batch").alias("batch")).where("batch is not null").selectExpr("batch", "cast(null as timestamp) marker")
    markers = later.unionByName(last)
    numbered = lines.withColumn("batch_start", arrival_hour()).join(F.broadcast(hours.select("batch_start", "batch")), "batch_start")
    rows = numbered.withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(files)).cast("int")).drop("batch_start")
    markers = markers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(files - 1))))
    staged = rows.unionByName(markers, allowMissingColumns=True).select("line_id", "received_at", "value", "marker", "batch", "part")
    with _settings(spark, _for_small_files(spark, folder)):
        staged.repartition("batch", "part").write.mode("append").partitionBy("batch", "part").parquet(folder)
    _date_in_order(spark, folder, (first or 1) - 1)
    return files


def _file_system(spark: SparkSession, folder: str):
    """Hadoop's path of ``folder`` and the file system it is on."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return root, root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _for_small_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Settings that make small files below ``folder`` cheap to write, without those that the session has set itself."""
    if _file_system(spark, folder)[1].getScheme() != "file":
        return {}
    hadoop, own = spark.sparkContext._jsc.hadoopConfiguration(), spark.conf.getAll
    return {key: value for key, value in LOCAL_FILES.items() if key not in own and hadoop.get(key) is None}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block."""
    before = {key: spark.conf.getAll.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _date_in_order(spark: SparkSession, folder: str, first: int) -> None:
    """Set the modification times of staged files, from batch ``first`` on, to follow the order of their hours."""
    root, system = _file_system(spark, folder)
    paths_of = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    # Level by level, because a recursive listing looks up every file's owner, with a system process each on local disks.
    parts = system.listStatus(paths_of(system.listStatus(root)))
    found = []
    for path in paths_of(system.listStatus(paths_of(parts))):
        if path.getName().endswith(".parquet"):
            batch = int(path.getParent().getParent().getName().split("=")[1])
            if batch >= first:
                found.append((batch, path))
    now = int(time.time() * 1000)
    for batch, path in found:
        system.setTimes(path, now + 10 * batch, -1)
    if found and system.getFileStatus(path).getModificationTime() != now + 10 * batch:
        raise RuntimeError(f"{folder}: the file system does not keep modification times, so hours would be read out of order")


def staged_events(spark: SparkSession, folder: str, files_per_hour: int, delay: str) -> DataFrame:
    """The staged feed as a stream of valid events, watermarked by event time and markers."""
    lines = spark.readStream.schema(STAGED_SCHEMA).option("maxFilesPerTrigger", files_per_hour).parquet(folder)
    events = lines.select(
        "line_id",
        arrival_hour().alias("batch_start"),
        parse_line_columns("value")["session_id"].alias("session_id"),
        F.coalesce(valid_time(), "marker").alias("event_time"),
    ).withWatermark("event_time", delay)
    if files_per_hour == 1:
        events = events.coalesce(1)  # one task reads the hour and keeps the state, without a shuffle between
    # The condition names the event time so that Spark can't drop the markers before they reach the watermark.
    return events.where("event_time is not null and (line_id is not null or event_time < timestamp '0001-01-02')")


def run_to_end(
    spark: SparkSession, stream: DataFrame, root: str, files_per_hour: int, look_ahead: bool = True, partition_by: str | None = None
) -> DataFrame:
    """Run a stream over the staged files not yet read into ``root``/output and return all it has written there.

    Every micro-batch is committed by itself, so one that is run again after a
    failure replaces its own rows.  The watermark that Spark used in each is
    added to ``root``/watermarks (see :func:`used_watermarks`).  The state has as
    many partitions as ``spark.sql.shuffle.partitions`` says at the first start, but
    no more than the busiest hour has files, because each costs time in every
    batch; a restart keeps that number.
    """
    return run_all_to_end(spark, {root: stream}, files_per_hour, look_ahead, partition_by)[0]


def run_all_to_end(
    spark: SparkSession, streams: dict[str, DataFrame], files_per_hour: int, look_ahead: bool = True, partition_by: str | None = None
) -> list[DataFrame]:
    """:func:`run_to_end` for several streams at the same time, each with a root of its own."""
    # After a marker, an empty batch would close sessions before the next hour's lines are in.
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(not look_ahead).lower(),
        # Lines merged before the shuffle would take late ones among them past the watermark.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "false",
        "spark.sql.streaming.numRecentProgressUpdates": str(MOST_BATCHES),
        "spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), files_per_hour)),
    }
    queries: list[StreamingQuery] = []
    with _settings(spark, settings | _for_small_files(spark, next(iter(streams)))):
        try:
            for root, stream in streams.items():
                writer = stream.writeStream.format("parquet").option("path", f"{root}/output")
                if partition_by:
                    writer = writer.partitionBy(partition_by)
                queries.append(writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:  # the others, if one has failed
                query.stop()
    for root, query in zip(streams, queries, strict=True):
        _keep_watermarks(spark, query, root)
    return [read_written(spark, stream.schema, f"{root}/output") for root, stream in streams.items()]


def _keep_watermarks(spark: SparkSession, query: StreamingQuery, root: str) -> None:
    marks = [
        {"batch": p["batchId"], "watermark": p["eventTime"]["watermark"], "rows": p["numInputRows"]}
        for p in query.recentProgress
        if "watermark" in p["eventTime"]
    ]
    table = pa.Table.from_pylist(marks, pa.schema({"batch": pa.int64(), "watermark": pa.string(), "rows": pa.int64()}))
    used = spark.createDataFrame(table).withColumn("watermark", F.col("watermark").cast("timestamp"))
    used.coalesce(1).write.mode("append").parquet(f"{root}/watermarks")


def used_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """``batch``, ``watermark`` and ``rows`` of every micro-batch run into ``root``, as Spark reported them.

    Batches have the numbers of :func:`arrival_hours`; batch 0 comes before the first hour.
    """
    return spark.read.parquet(f"{root}/watermarks")


def first_reaching(marks: np.ndarray, value: Column) -> Column:
    """Index of the first of the rising ``marks`` that is at least ``value``, by binary search."""
    steps = [1 << i for i in reversed(range(len(marks).bit_length()))]
    array = F.lit(marks)

    def narrowed(at: Column, step: Column) -> Column:
        return F.when(F.get(array, at + step - 1) < value, at + step).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), narrowed)
