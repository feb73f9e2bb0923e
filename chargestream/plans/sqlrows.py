"""Ad-hoc SQL over the stores, returned as JSON rows or map rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargestream.operators import rows
from chargestream.sources import read_table

STORE_TABLES = ("charge_store", "reg_store", "active_store", "store_catalog")

DEFAULT_JSON_SQL = (
    "SELECT c.ROW1, c.sumcharge, c.deviceId, r.account, r.ip FROM charge_store c "
    "LEFT JOIN reg_store r ON r.ROW1 = substring_index(c.ROW1, '.', 1)"
)
DEFAULT_MAP_SQL = (
    "SELECT c.ROW1 AS k, c.sumcharge AS v, r.ip AS v FROM charge_store c "
    "LEFT JOIN reg_store r ON r.ROW1 = substring_index(c.ROW1, '.', 1)"
)
# Existence check of the stored charge table plus its row count, dispatched as a select.
DEFAULT_STATEMENT_SQL = (
    "SELECT k.TABLE_NAME, count(DISTINCT k.COLUMN_NAME) AS n_columns, "
    "(SELECT count(*) FROM charge_store) AS n_rows "
    "FROM store_catalog k WHERE k.TABLE_NAME = 'stat_charge' GROUP BY k.TABLE_NAME"
)


def register_stores(spark: SparkSession, tables_dir: str, names: Sequence[str] = STORE_TABLES) -> None:
    """Register the store tables as temporary views under their own names."""
    for n in names:
        read_table(spark, tables_dir, n).createOrReplaceTempView(n)


def sql_json_rows(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_JSON_SQL) -> DataFrame:
    register_stores(spark, tables_dir)
    return rows.json_rows(rows.run_sql(spark, sql))


def sql_map_rows(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_MAP_SQL) -> DataFrame:
    register_stores(spark, tables_dir)
    return rows.map_rows(rows.run_sql(spark, sql))


def run_statement(
    spark: SparkSession, tables_dir: str, kind: str = "select", sql: str = DEFAULT_STATEMENT_SQL, table_name: str | None = None
) -> DataFrame:
    """Run a select over the stores, or create ``table_name`` by ``sql`` unless it exists."""
    register_stores(spark, tables_dir)
    return rows.run_statement(spark, kind, sql, table_name)
