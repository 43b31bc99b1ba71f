"""Gapless row numbers over a table of any size, and pages that open without reading those before them.

``row_number`` over a whole table sorts it in one task.  Here rows are dealt to
tasks by ranges of their order.  Each range numbers its own rows and adds the
number of rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.workspace import fresh_dir

PAGES_PER_FOLDER = 10_000


def number_rows(rows: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, from 0 in the given order, and ``total``, the number of rows.

    With ``group``, both are per group; its columns must not be NULL.  A large
    group is spread over many tasks.  Rows that tie in ``order`` take consecutive
    places.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "ranges")
    ranged = rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)  # a row must keep its range
    ranged = spark.read.schema(ranged.schema).parquet(path)
    whole = Window.partitionBy(*group)
    ranges = (
        ranged.groupBy(*group, "_range")
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(whole.orderBy("_range")) - F.col("_n"))
        .withColumn("total", F.sum("_n").over(whole))
    )
    own = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order)) - 1
    return (
        ranged.withColumn("_own", own)
        .join(ranges, [*group, "_range"])
        .withColumn("place", F.col("_before") + F.col("_own"))
        .drop("_range", "_own", "_n", "_before")
    )


def write_pages(rows: DataFrame, order: Sequence[Column | str], size: int, path: str) -> None:
    """Write ``rows`` as a table of numbered pages of ``size`` rows, with ``page`` and ``position``, both from 1."""
    numbered = number_rows(rows, order)
    paged = numbered.withColumn("position", F.col("place") + 1).withColumn("page", F.floor(F.col("place") / size) + 1)
    folder = F.floor(F.col("page") / PAGES_PER_FOLDER)
    paged.drop("place", "total").withColumn("folder", folder).repartitionByRange("page").sortWithinPartitions(
        "position"
    ).write.partitionBy("folder").parquet(path)


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page of a table that :func:`write_pages` has written.  Reads only the files that can hold it."""
    table = spark.read.parquet(path)
    return table.where((F.col("folder") == page // PAGES_PER_FOLDER) & (F.col("page") == page)).drop("folder")
