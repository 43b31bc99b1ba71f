"""How many spans of time are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventframe.functions.timeparse import MICROS_PER_SECOND, micros

MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE


def peak_open(spans: DataFrame, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """For each UTC hour in which a span is open, the largest number open at one instant, and the first such instant.

    A span is open from ``start`` (included) to ``end`` (excluded).  Returns
    ``hour_start``, ``peak_open`` and ``peak_at``.

    Starts and ends are steps up and down.  They are first added up per instant,
    then counted through within each minute, on top of what the minutes before
    leave open.
    """
    opened, closed = micros(start), micros(end)
    hours = F.sequence(F.floor(opened / HOUR), F.floor((closed - 1) / HOUR))
    steps = F.concat(
        F.array(F.struct(opened.alias("at"), F.lit(1).alias("step")), F.struct(closed.alias("at"), F.lit(-1).alias("step"))),
        # What is open as an hour begins counts in that hour too.
        F.transform(hours, lambda h: F.struct((h * HOUR).alias("at"), F.lit(0).alias("step"))),
    )
    per_instant = spans.where(opened < closed).select(F.inline(steps)).groupBy("at").agg(F.sum("step").alias("step"))
    per_instant = per_instant.withColumn("minute", F.floor(F.col("at") / MINUTE))
    # A row per minute.
    carried = per_instant.groupBy("minute").agg(F.sum("step").alias("change"))
    carried = carried.select("minute", (F.sum("change").over(Window.orderBy("minute")) - F.col("change")).alias("carried"))
    within = F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    return (
        per_instant.withColumn("within", within)
        .join(carried, "minute")
        .groupBy(F.floor(F.col("at") / HOUR).alias("hour"))
        .agg(F.max(F.struct((F.col("carried") + F.col("within")).alias("open"), (-F.col("at")).alias("before"))).alias("peak"))
        .where("peak.open > 0")
        .select(
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
            F.col("peak.open").alias("peak_open"),
            F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        )
    )
