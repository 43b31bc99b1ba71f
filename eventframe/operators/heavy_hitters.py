"""Keys that hold a large share of the rows, in one pass and bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, tolerance: float = 0.002) -> DataFrame:
    """Keys holding about ``share`` of the rows or more, with estimated counts.

    Every key with at least ``share * T`` rows is reported, no key with fewer
    than ``share / 2 * T`` is, and estimates are within ``tolerance * T``.
    ``T`` counts all rows of ``df``, NULL keys included, though NULL is never
    reported.  Returns ``key`` and ``n_est``.

    Each task keeps a frequent-items sketch of fixed size; the sketches are
    merged and the rows counted in the same aggregate.
    """
    # Estimates may be off by the tolerance: report from the middle between share / 2 and share.
    cutoff = 0.75 * share
    reported = math.ceil(1 / cutoff) + 1
    tracked = max(reported, math.ceil(20 / min(tolerance, share / 4)))
    found = df.agg(
        F.count("*").alias("total"), F.call_function("approx_top_k", F.col(key), F.lit(reported), F.lit(tracked)).alias("top")
    )
    return (
        found.select("total", F.explode("top").alias("top"))
        .where(F.col("top.item").isNotNull() & (F.col("top.count") >= cutoff * F.col("total")))
        .select(F.col("top.item").alias(key), F.col("top.count").alias("n_est"))
    )
