"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.workspace import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settle(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    several later jobs can use the rows.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def likely_in(rows: DataFrame, key: str, members: DataFrame, member: str, words: int = 1 << 17) -> DataFrame:
    """Rows whose ``key`` may occur as ``member`` in ``members``, to shrink the large side before an exact join.

    The members' hashes set bits in ``words`` 64-bit words, which are broadcast:
    2 MB at most, however many members there are.  No matching row is lost.
    Others pass more often the more members there are.
    """

    def bit(column: str):
        return F.pmod(F.xxhash64(column), F.lit(64 * words))

    def mask(column: str):
        return F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), 64) as int))")

    filled = (
        members.select(F.floor(bit(member) / 64).alias("_word"), mask(member).alias("_mask"))
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    return (
        rows.join(F.broadcast(filled), F.floor(bit(key) / 64) == F.col("_word"))
        .where(F.col("_bits").bitwiseAND(mask(key)) != 0)
        .drop("_word", "_bits")
    )


def one_per_id(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row per id: of rows that share one, the smallest, compared column by column.

    Rows without an id all stay.  Only rows with repeated ids are moved.
    """
    repeated = settle(rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated_ids")
    others = [c for c in rows.columns if c != key]
    least = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias("_least"))
    return rows.join(repeated, key, "left_anti").unionByName(least.select(key, "_least.*"))
