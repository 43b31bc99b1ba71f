"""Jobs that conform inbound member records (``inbound_records``) to fixed schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.operators.conform import conform, nest, rename_by_position
from eventframe.sources.tables import UTC_TODAY, ColumnSpec, insert, new_table
from eventframe.workspace import fresh_dir

# Target of the nested member: fields in this order, the struct never NULL.
MEMBER_TARGET = "rec_id BIGINT, member STRUCT<Name: STRING, ID: STRING> NOT NULL"

# Target of the nested profile: numbers become text, unknown fields are dropped.
PROFILE_TYPE = "STRUCT<ID: STRING, NAME: STRING, address: STRUCT<ZIP: STRING>, tags: ARRAY<STRING>>"
PROFILE_TARGET = f"rec_id BIGINT, profile {PROFILE_TYPE}"

MEMBER_PROFILE_TARGET = f"{MEMBER_TARGET}, profile {PROFILE_TYPE}"

POSITIONAL_NAMES = ["record_id", "member_id", "member_name", "member_profile"]


def read_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/inbound_records.parquet")


def conformed_member(inbound: DataFrame) -> DataFrame:
    """``rec_id`` and ``member``: ID and Name nested, conformed to Name-then-ID."""
    return conform(nest(inbound, "member", ["ID", "Name"], keep=["rec_id"]), MEMBER_TARGET)


def conformed_profile(inbound: DataFrame) -> DataFrame:
    """``rec_id`` and ``profile`` conformed to :data:`PROFILE_TYPE`."""
    return conform(inbound.select("rec_id", "profile"), PROFILE_TARGET)


def conform_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's ID and Name as a struct in the target's field order."""
    return conformed_member(read_inbound(spark, data_dir))


def conform_prune_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's profile reordered, pruned and cast to the target struct."""
    return conformed_profile(read_inbound(spark, data_dir))


def positional_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four inbound columns renamed by position."""
    return rename_by_position(read_inbound(spark, data_dir), POSITIONAL_NAMES)


def inbound_conform_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land conformed records in a member table whose load date defaults to today (UTC)."""
    inbound = read_inbound(spark, data_dir)
    # One projection conforms both nested columns: no join, one scan.
    rows = conform(nest(inbound, "member", ["ID", "Name"], keep=["rec_id", "profile"]), MEMBER_PROFILE_TARGET)
    table = new_table(
        spark,
        "members",
        [
            ColumnSpec("rec_id", "BIGINT"),
            ColumnSpec("member", "STRUCT<Name: STRING, ID: STRING>", not_null=True),
            ColumnSpec("profile", PROFILE_TYPE),
            ColumnSpec("loaded_on", "DATE", UTC_TODAY),
        ],
    )
    insert(spark, table, rows, columns=["rec_id", "member", "profile"])
    return spark.table(table)


def member_number(text: str = "ID", profile: str = "profile") -> Column:
    """The member a record is about: the number in its ID, however padded, zero-filled or prefixed, else that of the profile."""
    digits = F.regexp_extract(text, r"^\s*(?:ID-)?([0-9]+)\s*\z", 1)
    return F.coalesce(digits.try_cast("bigint"), F.col(f"{profile}.id"))


def member_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per member, from all records about it.

    Name and address come from the newest record that has them, the tags from all.
    ``out_dir`` must not exist.  Its folder ``unknown`` holds the records without a
    member number.  Returns the members written to ``members``.
    """
    out = out_dir or fresh_dir(spark, "member_master")
    records = read_inbound(spark, data_dir).withColumn("member_id", member_number())
    records.where("member_id is null").drop("member_id").write.parquet(f"{out}/unknown")
    tagged = records.where("member_id is not null").select(
        "member_id", "rec_id", "Name", F.col("profile.address").alias("address"), F.posexplode_outer("profile.tags").alias("at", "tag")
    )

    def newest(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("rec_id", column)))[column]

    members = tagged.groupBy("member_id").agg(
        newest("Name").alias("name"),
        newest("address").alias("address"),
        F.array_sort(F.collect_set("tag")).alias("tags"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("records"),
    )
    members.write.parquet(f"{out}/members")
    return spark.read.schema(members.schema).parquet(f"{out}/members")
