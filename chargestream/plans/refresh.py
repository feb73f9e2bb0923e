"""The nightly refresh: stores and report brought up to date from the topic, all at once.

Every run continues from the tables that the last one published.  It writes
its own into a new folder, and one marker at the end makes them current
together, so readers never see a report that disagrees with the stores, and a
failed run leaves nothing behind that a later one would read.  One refresh may
run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import field, is_event_time
from chargestream.operators import charges as ch
from chargestream.operators import keyed, ledger
from chargestream.operators import records as rec
from chargestream.operators import stores as st
from chargestream.operators.report import wide_report
from chargestream.plans.jobs import merge_charge_totals
from chargestream.plans.versions import VersionedTable, work_root
from chargestream.schemas import ACTIVE_TABLE_SCHEMA, CHARGE_TABLE_SCHEMA, REG_TABLE_SCHEMA, WIDE_TABLE_SCHEMA
from chargestream.scratch import stored
from chargestream.sources import read_event_lines, read_store

STORES = {"reg_store": REG_TABLE_SCHEMA, "active_store": ACTIVE_TABLE_SCHEMA, "charge_store": CHARGE_TABLE_SCHEMA}


class TableSet:
    """Tables under one root that become current together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.runs = spark, VersionedTable(spark, f"{root}/runs")
        self.current = self.runs.read().first().folder if self.runs.exists() else None
        self.new = f"{root}/data/{uuid.uuid4().hex}"

    def read(self, name: str) -> DataFrame | None:
        """The table as last published; None before the first run."""
        return None if self.current is None else self.spark.read.parquet(f"{self.current}/{name}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write this run's table and read it back; it is not current yet."""
        rows.write.parquet(f"{self.new}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.new}/{name}")

    def publish(self) -> None:
        self.runs.publish(self.spark.createDataFrame([(self.new,)], "folder string"))


def refused(lines: DataFrame) -> DataFrame:
    """``partition, offset, value, reason`` of the marked lines that no store can take."""
    df = rec.with_object(rec.marked(lines).select(*rec.RECORD_ID, "value"))
    obj = F.col("obj")
    other = F.when(~rec.keys_present(obj), rec.BAD_KEY).when(~is_event_time(field(obj, "optime")), rec.BAD_TIME)
    reason = F.coalesce(rec.charge_reason(obj), F.when(field(obj, "oper").isin("reg", "log"), other))
    found = df.select(*rec.RECORD_ID, "value", reason.alias("reason")).where("reason is not null")
    return rec.distinct_records(found).drop("topic")


def refresh(spark: SparkSession, lines: DataFrame, root: str, first: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Apply ``lines`` to the tables under ``root`` and return the report as published.

    ``first`` holds the stores to start from when nothing is published yet;
    missing ones start empty.  Charges that an earlier run applied are told by
    their record ids and never added twice, so lines may be given again.
    """
    tables = TableSet(spark, root)

    def before(name: str, schema) -> DataFrame:
        given = tables.read(name) if tables.current else (first or {}).get(name)
        return spark.createDataFrame([], schema) if given is None else given

    events = stored(rec.typed_events(lines, opers=["reg", "log", rec.CHARGE_OPER]), "refresh-events")
    reg, active, charge = (before(name, schema) for name, schema in STORES.items())
    reg = tables.write("reg_store", st.merge_reg(reg, st.reg_summary(events.where("oper = 'reg'"))))
    active = tables.write("active_store", st.merge_activity(active, st.activity_daily(events.where("oper = 'log'"))))
    applied = before("applied_charges", ledger.LEDGER_SCHEMA)
    charges = events.where((F.col("oper") == rec.CHARGE_OPER) & F.col("charge").isNotNull())
    totals = merge_charge_totals(charge, ch.daily_totals(ledger.not_applied(charges, applied)))
    charge = tables.write("charge_store", totals.withColumn("sumcharge", F.col("sumcharge").cast("string")))
    tables.write("applied_charges", ledger.with_applied(applied, charges))
    tables.write("refused_lines", refused(lines))
    columns = [c for c in WIDE_TABLE_SCHEMA.fieldNames() if c != "l_row1"]
    rows = wide_report(active, reg, charge)
    report = tables.write("report", keyed.upsert(before("report", WIDE_TABLE_SCHEMA), rows, "l_row1", columns))
    tables.publish()
    return report


def nightly_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stores and the report up to date from the whole topic; ``root`` keeps them from night to night."""
    first = {name: read_store(spark, tables_dir, name, schema) for name, schema in STORES.items()}
    return refresh(spark, read_event_lines(spark, tables_dir), root or work_root(spark), first)
