"""Session settings the jobs rely on, applied to a session the caller owns.

The jobs compute in UTC whatever the session zone is, but timestamps are
displayed and collected in the session zone, so results read the same
everywhere only under UTC.  Adaptive execution is kept on: it coalesces small
shuffle partitions and splits skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`SETTINGS` to ``spark`` and return it."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark
