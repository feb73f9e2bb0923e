"""Keyed change logs: per-batch folders of updated rows, folded to the latest row per key on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chargestream.scratch import nothing_there


class ChangeLog:
    """Rows changed by each micro-batch under ``<path>/batch_id=N``.

    With ``part`` (a string column name) and ``part_of`` (a function of the
    row giving it), each batch folder is further split by that column, so
    readers that know which values they need read only those folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str | None = None, part_of=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self.part_of = part_of

    @property
    def full_schema(self) -> StructType:
        extra = [StructField(self.part, StringType())] if self.part else []
        return StructType(list(self.schema.fields) + [StructField("batch_id", LongType())] + extra)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id``'s folder with ``rows`` (idempotent on replay)."""
        df = rows.select(*self.schema.fieldNames())
        writer = df.write.mode("overwrite")
        if self.part:
            # Rebalancing writes few files per folder, and splits a folder that is large.
            parted = df.withColumn(self.part, self.part_of(df))
            writer = parted.hint("rebalance", self.part).write.mode("overwrite").partitionBy(self.part)
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, after: int | None = None, before: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """Log rows with ``after < batch_id < before`` and, when given, ``part`` in ``parts`` (folders pruned).

        With both bounds, only those batch folders are listed, so the cost of
        a read does not grow with the number of batches ever written.
        """
        reader = self.spark.read.schema(self.full_schema)
        try:
            if after is not None and before is not None:
                if before - after <= 1:
                    return self.spark.createDataFrame([], self.full_schema)
                ids = ",".join(str(b) for b in range(after + 1, before))
                df = reader.option("basePath", self.path).parquet(f"{self.path}/batch_id={{{ids}}}")
            else:
                df = reader.parquet(self.path)
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return self.spark.createDataFrame([], self.full_schema)
        if after is not None:
            df = df.where(F.col("batch_id") > after)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if parts is not None and self.part:
            df = df.where(F.coalesce(self.part, F.lit("")).isin(parts))  # an empty folder name is read back as NULL
        return df

    def latest(self, keys: Sequence[str], after: int | None = None, before: int | None = None) -> DataFrame:
        """Latest logged row per key."""
        values = [c for c in self.schema.fieldNames() if c not in keys]
        df = self.read(after, before)
        if self.part:
            df = df.drop(self.part)
        g = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
        return g.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def foreach_batch_to(log: ChangeLog, transform=None):
    """A ``foreachBatch`` function writing (optionally transformed) batch rows to ``log``."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        log.write(transform(batch_df) if transform else batch_df, batch_id)

    return write
