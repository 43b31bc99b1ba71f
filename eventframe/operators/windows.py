"""Fixed event-time windows: tumbling and sliding counts per key.

Both use Spark's ``window`` grouping expression, which works the same on a
batch DataFrame and on a stream, aligned to 1970-01-01 00:00 UTC.  The count
is planned as a partial aggregate before the shuffle on ``(key, window)``, so
a hot key is spread over its windows and pre-combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_counts(
    df: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    size: str,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Count rows per key and ``[start, start + size)`` window.

    ``slide`` gives overlapping windows (each row counts in ``size / slide``
    windows).  ``watermark`` applies ``withWatermark`` first; on a stream in
    append mode this makes each window come out once, when final.  Rows with a
    NULL time fall out, as Spark's ``window`` drops them.

    Returns the keys, ``window_start``, ``window_end`` and ``n``.
    """
    ks = _keys(keys)
    if watermark is not None:
        df = df.withWatermark(ts, watermark)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        df.groupBy(*[F.col(k) for k in ks], win.alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*ks, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )


def tumbling_counts(df: DataFrame, keys, ts: str, size: str = "10 minutes", watermark: str | None = None) -> DataFrame:
    """Count rows per key in tumbling windows of ``size``."""
    return window_counts(df, keys, ts, size, None, watermark)


def sliding_counts(
    df: DataFrame, keys, ts: str, size: str = "10 minutes", slide: str = "5 minutes", watermark: str | None = None
) -> DataFrame:
    """Count rows per key in windows of ``size`` starting every ``slide``."""
    return window_counts(df, keys, ts, size, slide, watermark)
