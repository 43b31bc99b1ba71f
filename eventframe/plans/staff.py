"""Catalog-table jobs over ``staff`` and its change feed ``staff_changes``.

They cover typed catalog tables, column defaults (the ``DEFAULT`` keyword,
omitted columns, added and changed defaults, four file formats), lateral
column aliases, named query parameters, pagination, and merging a change feed
into a new table, at once or one day at a time with resumption.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.functions.timeparse import utc_date
from eventframe.operators.changes import latest_changes, merge_changes, normalized_op, rejected_changes
from eventframe.operators.paging import paginate, parameterized_page as _parameterized_page
from eventframe.sources.tables import FORMATS, UTC_TODAY, ColumnSpec, add_column, insert, new_table, set_default
from eventframe.workspace import fresh_dir

STAFF_COLUMNS = [
    ColumnSpec("staff_id", "BIGINT"),
    ColumnSpec("name", "STRING"),
    ColumnSpec("salary", "INT"),
    ColumnSpec("bonus", "INT"),
    ColumnSpec("hired_on", "DATE"),
]


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/staff.parquet")


def read_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/staff_changes.parquet")


def staff_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed Parquet catalog table, fill it in two appends, read it back.

    The first append loads staff hired before 2010, the second everyone else
    (later hires and unknown hire dates), so each row goes in exactly once.
    """
    staff = read_staff(spark, data_dir)
    table = new_table(spark, "staff", STAFF_COLUMNS)
    early = F.coalesce(F.col("hired_on") < F.lit(dt.date(2010, 1, 1)), F.lit(False))
    insert(spark, table, staff.where(early))
    insert(spark, table, staff.where(~early))
    return spark.table(table)


def paginate_staff(spark: SparkSession, data_dir: str, limit: int, offset: int) -> DataFrame:
    """Staff ordered by id: skip ``offset`` rows, keep ``limit``."""
    return paginate(read_staff(spark, data_dir).select("staff_id", "name"), [F.col("staff_id")], limit, offset)


def paginate_second_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page of one row after skipping one: the staff row with the second smallest id."""
    return paginate_staff(spark, data_dir, limit=1, offset=1)


def staff_by_salary_page(spark: SparkSession, data_dir: str, limit: int, offset: int) -> DataFrame:
    """Staff by salary, highest first (NULL last, ties by id), paged with bound parameters."""
    return _parameterized_page(
        spark,
        read_staff(spark, data_dir),
        ["staff_id", "name", "salary"],
        "salary DESC NULLS LAST, staff_id ASC",
        limit,
        offset,
    )


def parameterized_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third page of 25 rows (positions 51 to 75) of staff by salary."""
    return staff_by_salary_page(spark, data_dir, limit=25, offset=50)


STAFF_BELOW_ID_QUERY = "SELECT staff_id, name, salary, bonus, hired_on FROM {staff} WHERE staff_id < :max_id"


def staff_below_id(spark: SparkSession, data_dir: str, max_id: int) -> DataFrame:
    """Staff with ``staff_id < max_id``; the bound travels as a named parameter."""
    return spark.sql(STAFF_BELOW_ID_QUERY, args={"max_id": int(max_id)}, staff=read_staff(spark, data_dir))


def parameterized_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff below id 30000001003000."""
    return staff_below_id(spark, data_dir, 30000001003000)


# ``new_salary`` is a lateral alias: ``total`` reuses it in the same select list.
PAY_FOR_NAME_QUERY = """
SELECT staff_id, salary * 2 AS new_salary, new_salary + bonus AS total
FROM {staff} WHERE name = :p_name
"""


def pay_for_name(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Doubled salary and total with bonus for staff named exactly ``name``."""
    return spark.sql(PAY_FOR_NAME_QUERY, args={"p_name": name}, staff=read_staff(spark, data_dir))


def most_frequent_name(staff: DataFrame) -> str | None:
    """The most frequent non-NULL name, ties to the smallest in code-point order."""
    row = (
        staff.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("name").asc())
        .select("name")
        .first()
    )
    return row[0] if row else None


def lateral_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`pay_for_name` for the most frequent staff name."""
    return pay_for_name(spark, data_dir, most_frequent_name(read_staff(spark, data_dir)))


def pay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For everyone: doubled salary, then the total built on it in the same select."""
    return read_staff(spark, data_dir).selectExpr(
        "staff_id", "name", "salary * 2 AS new_salary", "new_salary + bonus AS total"
    )


def default_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hire dates, sending the ``DEFAULT`` keyword (today, UTC) for missing ones."""
    staff = read_staff(spark, data_dir).select("staff_id", "hired_on")
    table = new_table(spark, "hire_dates", [ColumnSpec("staff_id", "BIGINT"), ColumnSpec("hired_on", "DATE", UTC_TODAY)])
    insert(spark, table, staff.where(F.col("hired_on").isNotNull()))
    insert(spark, table, staff.where(F.col("hired_on").isNull()), use_default=["hired_on"])
    return spark.table(table)


def default_omitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert naming only id and name: ``hired_on`` takes its default, ``note`` NULL."""
    table = new_table(
        spark,
        "staff_names",
        [
            ColumnSpec("staff_id", "BIGINT"),
            ColumnSpec("name", "STRING"),
            ColumnSpec("hired_on", "DATE", UTC_TODAY),
            ColumnSpec("note", "STRING"),
        ],
    )
    insert(spark, table, read_staff(spark, data_dir), columns=["staff_id", "name"])
    return spark.table(table)


def default_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a defaulted column to a filled table, change the default, insert more.

    Existing rows read the date the column was added; ids inserted after the
    change (new ids with an insert in the change feed) read 2000-01-01.
    """
    staff = read_staff(spark, data_dir)
    table = new_table(spark, "staff_loads", [ColumnSpec("staff_id", "BIGINT"), ColumnSpec("name", "STRING")])
    insert(spark, table, staff)
    add_column(spark, table, ColumnSpec("loaded_on", "DATE", UTC_TODAY))
    set_default(spark, table, "loaded_on", "DATE'2000-01-01'")
    new_ids = (
        read_staff_changes(spark, data_dir)
        .where(normalized_op("op") == "insert")
        .select("staff_id")
        .distinct()
        .join(staff.select("staff_id"), "staff_id", "left_anti")
        .select("staff_id", F.lit(None).cast("string").alias("name"))
    )
    insert(spark, table, new_ids, columns=["staff_id", "name"])
    return spark.table(table)


def default_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same defaulted load into Parquet, ORC, JSON and CSV tables, read back."""
    staff = read_staff(spark, data_dir).select("staff_id", "name", "hired_on")
    cols = [ColumnSpec("staff_id", "BIGINT"), ColumnSpec("name", "STRING"), ColumnSpec("hired_on", "DATE", UTC_TODAY)]
    parts = []
    for fmt in FORMATS:
        table = new_table(spark, f"staff_{fmt}", cols, fmt)
        insert(spark, table, staff.where(F.col("hired_on").isNotNull()))
        insert(spark, table, staff.where(F.col("hired_on").isNull()), columns=["staff_id", "name"])
        parts.append(spark.table(table).select(F.lit(fmt).alias("format"), "staff_id", "name", "hired_on"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staff_changes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid change per staff id, op lower-cased and trimmed."""
    latest = latest_changes(read_staff_changes(spark, data_dir), "staff_id")
    return latest.select("staff_id", "change_id", "op", "salary", "bonus", "hired_on", "hired_on_default", "changed_at")


def staff_changes_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows whose op is missing or unknown, one per change id, op as written."""
    return rejected_changes(read_staff_changes(spark, data_dir)).select("change_id", "staff_id", "op", "changed_at")


HIRED_ON_DEFAULT = ColumnSpec("hired_on", "DATE", UTC_TODAY)
MERGED_STAFF_COLUMNS = STAFF_COLUMNS[:4] + [HIRED_ON_DEFAULT]


def _apply(base: DataFrame, changes: DataFrame) -> DataFrame:
    latest = latest_changes(changes, "staff_id")
    return merge_changes(
        base.select("staff_id", "name", "salary", "bonus", "hired_on"),
        latest,
        "staff_id",
        ["salary", "bonus", "hired_on"],
        {"hired_on": "hired_on_default"},
    )


def _write_merged(spark: SparkSession, merged: DataFrame, base_name: str) -> str:
    """Write a merge result to a new table whose ``hired_on`` defaults to today (UTC).

    Rows flagged for a reset receive the ``DEFAULT`` keyword for ``hired_on``.
    """
    path = fresh_dir(spark, base_name)
    merged.write.parquet(path)  # merged once, for both inserts
    merged = spark.read.schema(merged.schema).parquet(path)
    table = new_table(spark, base_name, MERGED_STAFF_COLUMNS)
    reset = F.col("_reset_hired_on")
    insert(spark, table, merged.where(~reset))
    insert(spark, table, merged.where(reset), use_default=["hired_on"])
    return table


def staff_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into staff as upserts and deletes, as a new table."""
    merged = _apply(read_staff(spark, data_dir), read_staff_changes(spark, data_dir))
    return spark.table(_write_merged(spark, merged, "staff_merged"))


def merge_changes_daily(
    spark: SparkSession, staff: DataFrame, changes: DataFrame, out_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Apply ``changes`` one UTC day at a time, each day merged into the previous day's table.

    Every day's table is written to a new folder below ``out_dir``.  The day and
    its folder are added to the log ``out_dir/_progress`` only after that write
    succeeds.  A rerun on the same ``out_dir`` resumes after the last finished
    day; so does a run after a stop requested with ``stop_after`` (days to apply
    in this call).  Returns the table of the last finished day.
    """
    progress = f"{out_dir}/_progress"
    try:
        last = spark.read.schema("day date, path string").parquet(progress).orderBy(F.desc("day")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    done = last and last.day
    dated = changes.withColumn("_day", utc_date("changed_at"))
    # The distinct change days: one small row per day reaches the driver.
    days = [r[0] for r in dated.select("_day").distinct().orderBy("_day").collect()]
    pending = [d for d in days if done is None or d > done]
    current = spark.read.parquet(last.path) if last else staff
    for i, day in enumerate(pending):
        if stop_after is not None and i >= stop_after:
            break
        # A range on changed_at (not the derived date) reaches the Parquet scan.
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        todays = changes.where(
            (F.col("changed_at") >= F.lit(start)) & (F.col("changed_at") < F.lit(start + dt.timedelta(days=1)))
        )
        merged = _apply(current, todays)
        today = F.expr(UTC_TODAY)
        merged = merged.withColumn("hired_on", F.when(F.col("_reset_hired_on"), today).otherwise(F.col("hired_on")))
        path = f"{out_dir}/{day.isoformat()}-{uuid.uuid4().hex[:12]}"
        merged.drop("_reset_hired_on").write.parquet(path)
        spark.createDataFrame([(day, path)], "day date, path string").write.mode("append").parquet(progress)
        # Reading the written table back cuts the lineage for the next day.
        current = spark.read.parquet(path)
    return current


def staff_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day merge of the change feed, stopped once midway and resumed."""
    staff = read_staff(spark, data_dir)
    changes = read_staff_changes(spark, data_dir)
    out = fresh_dir(spark, "staff_daily_merge")
    merge_changes_daily(spark, staff, changes, out, stop_after=3)
    return merge_changes_daily(spark, staff, changes, out).select("staff_id", "name", "salary", "bonus", "hired_on")
