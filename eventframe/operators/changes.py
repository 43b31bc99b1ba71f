"""Change feeds: normalize, compact to the latest change, and merge into a table.

A change row carries ``change_id``, the target key, an ``op`` and the new
values.  Redelivered changes repeat their row exactly.  ``op`` is compared
after trimming and lower-casing; anything other than insert, update or delete
(NULL included) is not applied.

The latest change per key is a ``max`` over a struct whose first fields are
``(changed_at, change_id)``; it is planned as a partial aggregate, so a key
with many changes is combined on the map side and never gathered in one task.
Parquet tables cannot be updated in place, so a merge writes a new table:
a full outer join of the base and the latest changes on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventframe.functions.timeparse import utc_date

VALID_OPS = ("insert", "update", "delete")


def normalized_op(op: Column | str = "op") -> Column:
    """``op`` trimmed of surrounding white space and lower-cased."""
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def is_valid_op(op: Column | str = "op") -> Column:
    """True for insert, update or delete after normalizing; false for NULL."""
    return F.coalesce(normalized_op(op).isin(*VALID_OPS), F.lit(False))


def rejected_changes(changes: DataFrame, key: str = "change_id") -> DataFrame:
    """Changes whose op is missing or unknown, one row per ``change_id``."""
    return changes.where(~is_valid_op("op")).dropDuplicates([key])


def latest_changes(
    changes: DataFrame,
    key: str,
    order: Sequence[str] = ("changed_at", "change_id"),
) -> DataFrame:
    """The latest valid change per ``key`` (largest ``order`` tuple), op normalized.

    Repeated rows of one change are identical, so they need no separate
    de-duplication: the maximum is the same either way.
    """
    rest = [c for c in changes.columns if c not in (key, *order)]
    valid = changes.where(is_valid_op("op")).withColumn("op", normalized_op("op"))
    latest = valid.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_c"))
    return latest.select(key, *[F.col(f"_c.{c}").alias(c) for c in changes.columns if c != key])


def merge_changes(
    base: DataFrame,
    latest: DataFrame,
    key: str,
    set_columns: Sequence[str],
    reset_flags: dict[str, str] | None = None,
) -> DataFrame:
    """Apply the latest change per key to ``base``.

    ``delete`` removes the row; ``insert`` and ``update`` set ``set_columns``
    to the change's values (NULLs included), adding the row if the key is
    new, with the base's other columns NULL.  Rows without a change stay as
    they are.  ``reset_flags`` maps a column to a boolean flag column of the
    change; the result carries ``_reset_<column>`` (true where the flag is
    true) so the writer can send the column's default for those rows.
    """
    reset_flags = reset_flags or {}
    b = base.alias("b")
    c = latest.alias("c")
    joined = b.join(c, F.col(f"b.{key}") == F.col(f"c.{key}"), "full_outer")
    changed = F.col(f"c.{key}").isNotNull()
    out = [F.coalesce(F.col(f"b.{key}"), F.col(f"c.{key}")).alias(key)]
    for col in base.columns:
        if col == key:
            continue
        if col in set_columns:
            out.append(F.when(changed, F.col(f"c.{col}")).otherwise(F.col(f"b.{col}")).alias(col))
        else:
            out.append(F.col(f"b.{col}").alias(col))
    for col, flag in reset_flags.items():
        out.append((changed & F.coalesce(F.col(f"c.{flag}"), F.lit(False))).alias(f"_reset_{col}"))
    return joined.where(~changed | (F.col("c.op") != "delete")).select(*out)


def change_versions(changes: DataFrame, key: str, at: str = "changed_at", change_id: str = "change_id") -> DataFrame:
    """Every valid change that counts, op normalized, with ``next_at``, the time of the key's next one (NULL if none).

    Of a key's changes at the same time only the one with the largest id counts.
    Changes are put in order within each UTC day of a key and then day by day,
    so a key with very many changes is spread over its days.
    """
    rest = [c for c in changes.columns if c not in (key, at, change_id)]
    valid = changes.where(is_valid_op("op")).withColumn("op", normalized_op("op"))
    counting = valid.groupBy(key, at).agg(F.max(F.struct(change_id, *rest)).alias("_c")).select(key, at, "_c.*", utc_date(at).alias("_day"))
    later_that_day = F.lead(at).over(Window.partitionBy(key, "_day").orderBy(at))
    days = counting.groupBy(key, "_day").agg(F.min(at).alias("_first"))
    days = days.withColumn("_next_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day"))).drop("_first")
    return (
        counting.withColumn("_next", later_that_day)
        .join(days, [key, "_day"])
        .select(*changes.columns, F.coalesce("_next", "_next_day").alias("next_at"))
    )
