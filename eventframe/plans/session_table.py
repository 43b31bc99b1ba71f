"""A table of line sessions kept up to date day by day, with a log of what each day changed.

Lines may arrive hours or days after their event.  Each day's lines change a few
sessions, and only those are worked out again: the ones a new line falls into
or comes close to.

Sessions are stored by the UTC date on which they end.  A day writes the dates
it changes anew, in a folder of its own, and then notes in ``_progress`` which
folder holds which date from now on.  A run that stops before that note leaves
no trace in the table, and the next one takes the day up again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.functions.timeparse import utc_date
from eventframe.operators.sessions import session_changes
from eventframe.plans.line_feed import LINE_SESSION_GAP_SECONDS
from eventframe.sources.event_log import parse_lines, read_line_feed
from eventframe.workspace import fresh_dir, read_written

SESSION = "session_id string, window_start timestamp, window_end timestamp, n long"
CORRECTION = f"published_on date, action string, {SESSION}"
PROGRESS = "published_on date, run string, ended_on date"


def _progress(spark: SparkSession, root: str) -> tuple[set[str], dict[dt.date, str], dt.date | None]:
    """Finished runs, the run that holds each date's sessions, and the last finished day."""
    rows = read_written(spark, PROGRESS, f"{root}/_progress").orderBy("published_on").collect()  # a few a day
    held = {r.ended_on: r.run for r in rows if r.ended_on}
    return {r.run for r in rows}, held, rows[-1].published_on if rows else None


def _sessions(spark: SparkSession, root: str, held: dict[dt.date, str]) -> DataFrame:
    """The sessions of the given dates.  Only their folders are read."""
    if not held:
        return spark.createDataFrame([], SESSION)
    stored = spark.read.schema(f"{SESSION}, run string, ended_on date").parquet(f"{root}/sessions")
    folders = [f"{run} {day}" for day, run in held.items()]
    return stored.where(F.concat_ws(" ", "run", "ended_on").isin(folders)).drop("run", "ended_on")


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions, as of the last day taken in below ``root``."""
    return _sessions(spark, root, _progress(spark, root)[1])


def corrections(spark: SparkSession, root: str) -> DataFrame:
    """What every day has changed.  Applied day by day, it gives :func:`current_sessions`."""
    runs = _progress(spark, root)[0]
    if not runs:
        return spark.createDataFrame([], CORRECTION)
    stored = spark.read.schema(f"{CORRECTION}, run string").parquet(f"{root}/corrections")
    return stored.where(F.col("run").isin(sorted(runs))).drop("run")


def take_in_days(lines: DataFrame, root: str, stop_after: int | None = None) -> None:
    """Bring the session table below ``root`` up to date with ``lines``, one day of arrival after the other.

    Starts after the last day taken in.  ``stop_after`` limits the days of this call.
    """
    spark = lines.sparkSession
    _, held, last = _progress(spark, root)
    received_on = utc_date("received_at")
    days = [r[0] for r in lines.select(received_on).distinct().collect() if last is None or r[0] > last]  # a row a day
    for day in sorted(days)[:stop_after]:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        todays = lines.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
        events = parse_lines(todays).where("reason is null").select("session_id", "event_time")
        run = f"{day}-{uuid.uuid4().hex[:12]}"

        earliest = events.agg(F.min(utc_date("event_time"))).first()[0]
        near = {ended: r for ended, r in held.items() if earliest and ended >= earliest}
        changes = session_changes(_sessions(spark, root, near), events, "session_id", "event_time", LINE_SESSION_GAP_SECONDS)
        changes = changes.select(F.lit(day).alias("published_on"), "action", "session_id", "window_start", "window_end", "n")
        changes.write.parquet(f"{root}/corrections/run={run}")
        changes = spark.read.schema(CORRECTION).parquet(f"{root}/corrections/run={run}")

        ended_on = utc_date("window_end")
        changed = [r[0] for r in changes.select(ended_on).distinct().collect()]
        before = _sessions(spark, root, {d: held[d] for d in changed if d in held})
        gone = changes.where("action = 'withdraw'").select("session_id", "window_start")
        after = before.join(gone, ["session_id", "window_start"], "left_anti").unionByName(
            changes.where("action = 'add'").select(before.columns)
        )
        after.withColumn("ended_on", ended_on).write.partitionBy("ended_on").parquet(f"{root}/sessions/run={run}")

        noted = [(day, run, d) for d in changed] or [(day, run, None)]
        spark.createDataFrame(noted, PROGRESS).coalesce(1).write.mode("append").parquet(f"{root}/_progress")
        held |= dict.fromkeys(changed, run)


def session_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions that each day's newly arrived lines add or withdraw, late lines included."""
    root = fresh_dir(spark, "session_table")
    take_in_days(read_line_feed(spark, f"{data_dir}/line_feed.parquet"), root)
    return corrections(spark, root)
