"""Conforming DataFrames to a target schema by name, at every depth.

``DataFrame.to(schema)`` matches columns and nested struct fields by name
(case-insensitively under the default resolver), puts them in the target's
order, drops what the target lacks and casts where a cast is safe (numbers to
text, for instance).  A NULL struct stays NULL.  It is one projection: no
shuffle, and it fuses into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def nest(df: DataFrame, name: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` and pack ``fields`` into one struct column ``name``.

    A struct built this way is never NULL, even when all its fields are.
    """
    return df.select(*keep, F.struct(*fields).alias(name))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder, prune and cast ``df`` (nested fields included) to ``schema``."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.to(target)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns new names by position; types and values are unchanged."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)
