"""Reading the raw text event log and the raw line feed.

Both are read under explicit schemas so nothing is inferred from the data;
Parquet column pruning and filter pushdown still apply, since every later step
is a Catalyst expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventframe.functions.lines import SEPARATOR, parse_line_columns
from eventframe.functions.timeparse import parse_utc_time

# The raw event log: an entity key and its event time, both as received text.
EVENT_LOG_SCHEMA = StructType(
    [
        StructField("event_id", StringType(), True),
        StructField("time_received", StringType(), True),
    ]
)

# The raw line feed: arrival sequence number, arrival instant and the line.
LINE_FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)


def read_event_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The event log as two nullable text columns, ``event_id`` and ``time_received``."""
    return spark.read.schema(EVENT_LOG_SCHEMA).format(fmt).load(path)


def with_event_time(df: DataFrame, text: str = "time_received", out: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time; invalid or NULL text gives NULL, never an error."""
    return df.withColumn(out, parse_utc_time(text))


def valid_events(df: DataFrame, text: str = "time_received", out: str = "event_time") -> DataFrame:
    """Rows whose time text parses, with the parsed time in ``out``."""
    return with_event_time(df, text, out).where(F.col(out).isNotNull())


def read_line_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The line feed: ``line_id``, ``received_at`` and ``value``."""
    return spark.read.schema(LINE_FEED_SCHEMA).format(fmt).load(path)


def parse_lines(df: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Add ``session_id``, ``time_text``, ``event_time`` and ``reason`` to each line.

    With ``strict``, a line without a second field stops the job instead of
    getting a reason.
    """
    if strict:
        complaint = F.concat(F.lit("line without a second field: "), F.coalesce(value, F.lit("NULL")))
        df = df.withColumn(value, F.when(F.instr(value, SEPARATOR) > 0, F.col(value)).otherwise(F.raise_error(complaint)))
    parts = parse_line_columns(value)
    return df.select("*", *[c.alias(n) for n, c in parts.items()])
