"""Jobs that follow staff through time, from the table ``staff`` and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.functions.timeparse import utc_date
from eventframe.operators.changes import change_versions, is_valid_op, normalized_op
from eventframe.plans.staff import read_staff, read_staff_changes


def staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every staff record, with the time it was in force.

    ``valid_from`` is NULL for a record as it was before all changes, ``valid_to``
    for one that still holds.  A record as of a moment is the version with
    ``valid_from <= moment < valid_to``, NULL bounds being open.
    """
    staff = read_staff(spark, data_dir)
    changes = change_versions(read_staff_changes(spark, data_dir), "staff_id")
    first_change = changes.groupBy("staff_id").agg(F.min("changed_at").alias("valid_to"))
    original = staff.join(first_change, "staff_id", "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    hired_on = F.when(F.coalesce("hired_on_default", F.lit(False)), utc_date("changed_at")).otherwise(F.col("hired_on"))
    later = (
        changes.where("op <> 'delete'")
        .select(
            "staff_id",
            F.col("changed_at").alias("valid_from"),
            F.col("next_at").alias("valid_to"),
            "salary",
            "bonus",
            hired_on.alias("hired_on"),
        )
        .join(staff.select("staff_id", "name"), "staff_id", "left")
    )
    columns = ["staff_id", "valid_from", "valid_to", "name", "salary", "bonus", "hired_on"]
    return original.select(columns).unionByName(later.select(columns))


def payroll_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and pay at the end of every UTC day of the change feed, and how many joined and left that day.

    Only days on which a record changes are worked out, as differences to the day
    before.  Running sums over these give every day's totals.
    """
    staff = read_staff(spark, data_dir)
    changes = read_staff_changes(spark, data_dir).where(is_valid_op("op"))

    def state(present, salary: str, bonus: str):
        def amount(c: str):
            return F.coalesce(F.when(present, F.col(c)), F.lit(0)).cast("long")

        return F.struct(present.cast("long").alias("present"), amount(salary).alias("salary"), amount(bonus).alias("bonus"))

    last = F.max(F.struct("changed_at", "change_id", normalized_op("op").alias("op"), "salary", "bonus")).alias("last")
    days = changes.groupBy("staff_id", utc_date("changed_at").alias("day")).agg(last)
    before_all = staff.select("staff_id", state(F.lit(True), "salary", "bonus").alias("original"))
    nothing = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("present", "salary", "bonus")))
    earlier = F.lag("now").over(Window.partitionBy("staff_id").orderBy("day"))
    steps = (
        days.withColumn("now", state(F.col("last.op") != "delete", "last.salary", "last.bonus"))
        .withColumn("earlier", earlier)
        .join(before_all, "staff_id", "left")
        .withColumn("before", F.coalesce("earlier", "original", nothing))
        .groupBy("day")
        .agg(
            *(F.sum(F.col(f"now.{c}") - F.col(f"before.{c}")).alias(c) for c in ("present", "salary", "bonus")),
            F.count_if(F.col("now.present") > F.col("before.present")).alias("joined"),
            F.count_if(F.col("now.present") < F.col("before.present")).alias("departed"),
        )
    )
    # From here on a row per day, and one without a day for the staff before all changes.
    original = staff.agg(F.count("*").alias("present"), F.sum("salary").alias("salary"), F.sum("bonus").alias("bonus"))
    calendar = steps.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy(F.asc_nulls_first("day"))
    return (
        calendar.join(steps, "day", "left")
        .unionByName(original, allowMissingColumns=True)
        .fillna(0)
        .select(
            "day",
            F.sum("present").over(so_far).alias("headcount"),
            F.sum("salary").over(so_far).alias("salary_total"),
            F.sum("bonus").over(so_far).alias("bonus_total"),
            "joined",
            "departed",
        )
        .where("day is not null")
    )
