"""Jobs over device wall-clock times (``local_times``: ``entry_id``, ``event_key``, ``local_time``, ``zone``).

``local_time`` is a zone-free ``TIMESTAMP_NTZ``.  Sessions and hourly windows
stay on the wall clock and never depend on the session time zone; only
:func:`local_time_to_utc` applies each row's own zone.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.operators.local_time import wall_clock_to_instant
from eventframe.operators.sessions import sessionize
from eventframe.operators.windows import tumbling_counts
from eventframe.sources.tables import ColumnSpec, insert, new_table
from eventframe.workspace import fresh_dir

READ_ZONES = ("UTC", "America/New_York", "Asia/Kolkata")


def read_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/local_times.parquet")


def local_time_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute-gap sessions per key on the wall clock, with zone-free bounds."""
    rows = read_local_times(spark, data_dir).select("event_key", "local_time")
    return sessionize(rows, "event_key", "local_time", 1800)


def local_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key and wall-clock hour."""
    rows = read_local_times(spark, data_dir).where(F.col("local_time").isNotNull())
    return tumbling_counts(rows, "event_key", "local_time", "1 hour")


def local_time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device time as a UTC instant using the row's own zone."""
    rows = read_local_times(spark, data_dir)
    return rows.select("entry_id", "local_time", "zone", wall_clock_to_instant("local_time", "zone").alias("instant"))


def ntz_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store wall-clock times in a table, read them back under three session zones.

    Each read runs, and is written out, while the session zone is set to its
    zone; the original zone is restored afterwards.
    """
    rows = read_local_times(spark, data_dir).select("entry_id", "local_time")
    table = new_table(spark, "wall_clock", [ColumnSpec("entry_id", "BIGINT"), ColumnSpec("local_time", "TIMESTAMP_NTZ")])
    cutoff = F.lit("2025-03-09 00:00:00").cast("timestamp_ntz")
    before_dst = F.coalesce(F.col("local_time") < cutoff, F.lit(False))
    insert(spark, table, rows.where(before_dst))
    insert(spark, table, rows.where(~before_dst))
    out = fresh_dir(spark, "ntz_roundtrip")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in READ_ZONES:
            spark.conf.set("spark.sql.session.timeZone", zone)
            spark.table(table).select(F.lit(zone).alias("read_zone"), "entry_id", "local_time").write.mode(
                "overwrite"
            ).parquet(f"{out}/{zone.replace('/', '_')}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    parts = [spark.read.parquet(f"{out}/{z.replace('/', '_')}") for z in READ_ZONES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
