"""Pages of a sorted DataFrame: skip ``offset`` rows, keep the next ``limit``.

Sort, offset and limit fuse into one top-k (``TakeOrderedAndProject``) that
keeps ``offset + limit`` rows per task, so no task sorts the whole input.  A
limit is required: an offset alone would move every row to one partition.
Pages are deterministic only if the sort order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def paginate(df: DataFrame, order_by: Sequence[Column | str], limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``df`` in ``order_by`` order."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be non-negative")
    return df.orderBy(*order_by).offset(offset).limit(limit)


PARAMETERIZED_PAGE_QUERY = """
SELECT CAST(:p_offset + row_number() OVER (ORDER BY {order}) AS BIGINT) AS position, {columns}
FROM (SELECT {columns} FROM {{rows}} ORDER BY {order} LIMIT :p_limit OFFSET :p_offset)
"""


def parameterized_page(
    spark: SparkSession, rows: DataFrame, columns: Sequence[str], order: str, limit: int, offset: int
) -> DataFrame:
    """A page whose size and offset are bound as named parameters.

    ``order`` is an ``ORDER BY`` list written by the caller (code, not data);
    ``limit`` and ``offset`` only ever travel as parameter values.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    query = PARAMETERIZED_PAGE_QUERY.format(order=order, columns=cols)
    return spark.sql(query, args={"p_limit": int(limit), "p_offset": int(offset)}, rows=rows)
