"""Where jobs put the tables, checkpoints and sinks they write.

Everything a job writes goes under the shared folder the cluster names as the
checkpoint directory (``spark.checkpoint.dir``), so executors on every node see
it and nothing lands on a machine-local disk.  Each call gets a fresh,
uniquely named subfolder, so reruns never collide with earlier output.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a path every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`shared_root` for ``name``."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name)
    return f"{shared_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name)
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def read_written(spark: SparkSession, schema: str | StructType, path: str) -> DataFrame:
    """The Parquet rows written to ``path`` so far; none if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
