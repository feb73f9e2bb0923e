"""Store catalog operations: existence checks, table counts, column listings, create-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargestream.schemas import CHARGE_TABLE_SCHEMA


def require_name(name: str | None, what: str = "table name") -> str:
    """Refuse a missing or blank name."""
    if name is None or not str(name).strip():
        raise ValueError(f"a blank {what} is not allowed")
    return name


def existence(spark: SparkSession, catalog: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each requested name: whether a catalog row has exactly that TABLE_NAME.

    Names are compared as given (case-sensitive, quotes kept, no trimming).
    The requested list is small and built as a DataFrame, and it is joined
    to the distinct catalog names (a semi-join style left join), so the
    catalog is never collected.
    """
    for n in names:
        require_name(n)
    req = spark.createDataFrame([(n,) for n in names], "table_name string").distinct()
    known = catalog.select(F.col("TABLE_NAME").alias("table_name")).distinct().withColumn("_hit", F.lit(True))
    j = req.join(known, "table_name", "left")
    exists = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("table_name", exists.alias("exists"), (~exists).alias("created"))


def distinct_table_count(catalog: DataFrame) -> DataFrame:
    """Per schema (NULL its own group): distinct table names and rows that name a column."""
    return catalog.groupBy(F.col("TABLE_SCHEM").alias("schema")).agg(
        F.countDistinct("TABLE_NAME").alias("n_tables"),
        F.count("COLUMN_NAME").alias("n_columns"),
    )


def table_columns(catalog: DataFrame, name: str) -> DataFrame:
    """Columns of one table in declared order; the name is bound as a value."""
    require_name(name)
    return (
        catalog.where((F.col("TABLE_NAME") == F.lit(name)) & F.col("COLUMN_NAME").isNotNull())
        .select("COLUMN_NAME", "ORDINAL_POSITION", "COLUMN_FAMILY", "DATA_TYPE")
        .orderBy("ORDINAL_POSITION")
    )


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType = CHARGE_TABLE_SCHEMA,
    location: str | None = None,
) -> bool:
    """Create an empty Parquet table with ``schema`` when the catalog has no table ``name``.

    Returns True when it was created, False when it already existed (and is
    left untouched).  Name comparison follows Spark's catalog.
    """
    require_name(name)
    if spark.catalog.tableExists(name):
        return False
    writer = spark.createDataFrame([], schema).write.format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return True
