"""Versioned keyed tables with atomic publish.

Layout under a table root (any Hadoop-compatible path, e.g. the cluster's
shared storage):

* ``data/version=N/``  the table's N-th version (Parquet);
* ``_commits/version=N/`` a one-row marker written only after version N's
  data job has committed.

Readers take the highest committed version, so a half-written version is
never visible.  A retried run replaces the data of a version that was not
committed; a committed version is never written again.  New versions are
computed from older ones and written beside them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargestream.scratch import nothing_there


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def data_path(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def latest_version(self) -> int | None:
        try:
            commits = self.spark.read.parquet(self.commits_path)
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return None
        return commits.agg(F.max("version")).first()[0]

    def committed(self, version: int) -> bool:
        return self.exists() and not self.spark.read.parquet(self.commits_path).where(F.col("version") == version).isEmpty()

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None, schema: StructType | None = None) -> DataFrame:
        """The given or latest committed version; an empty frame of ``schema`` when there is none."""
        v = self.latest_version() if version is None else version
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.data_path(v))

    def publish(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version and mark it committed; returns the version number.

        A version that is committed already stays as it is: its readers may
        include ``df`` itself.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif self.committed(version):
            return version
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.data_path(version))
        marker = self.spark.createDataFrame(
            [(dt.datetime.now(dt.timezone.utc).isoformat(), uuid.uuid4().hex)], "committed_at string, run_id string"
        )
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.commits_path}/version={version}")
        return version


def work_root(spark: SparkSession) -> str:
    """A fresh folder for one run under the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir); never
    falls back to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{base.rstrip('/')}/chargestream-runs/{uuid.uuid4().hex}"
