"""Intermediate tables in the cluster's shared checkpoint folder.

Jobs that use a result several times, or loop over it, write it here and read
it back.  That cuts the lineage, survives lost executors, and gives Spark the
table's true size when it plans the next join.  Every table gets a new folder;
the cluster's own clean-up of the checkpoint folder removes old runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else by ``setCheckpointDir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return base.rstrip("/")


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder is absent or holds no files yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back."""
    path = f"{scratch_root(df.sparkSession)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
