"""Scripts of statements on one stored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargestream.operators import keyed
from chargestream.plans.versions import VersionedTable, work_root
from chargestream.schemas import ACTIVE_COLUMNS, ACTIVE_TABLE_SCHEMA
from chargestream.sources import read_table


@dataclass(frozen=True)
class Statement:
    """One statement.

    ``create`` makes the table with ``schema`` unless it exists.  ``upsert``
    writes all columns of ``rows``, one row per key.  ``delete`` removes, and
    ``select`` returns, the rows for which ``where`` is true; without it, all.
    A kind of blanks only does nothing.
    """

    kind: str
    schema: StructType | None = None
    rows: DataFrame | None = None
    where: Column | None = None


class StoredTable:
    """A keyed table that statements change; every change is published as a new version."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.table, self.key = VersionedTable(spark, root), key

    def rows(self) -> DataFrame:
        return self.table.read()

    def count(self) -> int:
        return self.rows().count() if self.table.exists() else 0

    def run(self, statement: Statement) -> tuple[int, DataFrame | None]:
        """The number of rows created (0), written, removed or returned, and a select's rows; -1 for a blank statement."""
        kind = statement.kind.strip().lower()
        if not kind:
            return -1, None
        if kind == "create":
            if not self.table.exists():
                self.table.publish(self.table.spark.createDataFrame([], statement.schema))
            return 0, None
        if kind == "upsert":
            now = self.rows()
            self.table.publish(keyed.upsert(now, statement.rows, self.key, [c for c in now.columns if c != self.key]))
            return statement.rows.count(), None
        where = F.lit(True) if statement.where is None else statement.where
        if kind == "delete":
            before = self.count()
            self.table.publish(keyed.delete_where(self.rows(), where))
            return before - self.count(), None
        if kind == "select":
            found = self.rows().where(where)
            return found.count(), found
        raise ValueError(f"unsupported statement kind: {statement.kind!r}")


def run_script(spark: SparkSession, table: StoredTable, statements: Sequence[Statement]) -> tuple[DataFrame, list[DataFrame]]:
    """Run the statements in order, each on the table as the one before left it.

    Returns ``step, kind, affected, table_rows`` of each statement, and the
    rows of each select.  A statement that fails ends the script; the changes
    before it stay published.
    """
    report, selected = [], []
    for step, statement in enumerate(statements, 1):
        affected, rows = table.run(statement)
        report.append((step, statement.kind.strip().lower() or "blank", affected, table.count()))
        if rows is not None:
            selected.append(rows)
    return spark.createDataFrame(report, "step int, kind string, affected long, table_rows long"), selected


def store_script_job(spark: SparkSession, tables_dir: str, account: str = "loadtest_bot", root: str | None = None) -> DataFrame:
    """Fill an activity table, apply the changes that wait for it and remove a test account, as one script."""
    active, changes = (read_table(spark, tables_dir, name) for name in ("active_store", "active_changes"))
    create = Statement("create", schema=ACTIVE_TABLE_SCHEMA)
    latest = keyed.latest_changes(changes, "ROW1", "seq", ACTIVE_COLUMNS[1:])
    script = [
        create,
        Statement("upsert", rows=active),
        Statement("upsert", rows=latest),
        create,
        Statement("delete", where=F.col("account") == account),
        Statement("  "),
        Statement("select"),
    ]
    table = StoredTable(spark, f"{root or work_root(spark)}/active_table", "ROW1")
    return run_script(spark, table, script)[0]
