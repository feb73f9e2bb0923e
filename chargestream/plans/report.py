"""The wide charge x activity x registration report from the stores or from the topic alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.operators import records as rec
from chargestream.operators.report import wide_report, wide_report_one_pass
from chargestream.plans.charges import charge_daily
from chargestream.plans.stores import activity_daily_from_events, reg_summary_from_events
from chargestream.sources import read_event_lines, read_table


def wide_report_from_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows from active_store, reg_store and charge_store; charge cells forced to -1."""
    return wide_report(
        read_table(spark, tables_dir, "active_store"),
        read_table(spark, tables_dir, "reg_store"),
        read_table(spark, tables_dir, "charge_store"),
        always_default=True,
    )


def wide_report_soft_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows where charge cells default only when missing."""
    return wide_report(
        read_table(spark, tables_dir, "active_store"),
        read_table(spark, tables_dir, "reg_store"),
        read_table(spark, tables_dir, "charge_store"),
        always_default=False,
    )


def wide_report_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows built end to end from the topic: activity, registration and charge rows all derived.

    One scan and parse of the topic feeds all three sides (see
    :func:`operators.report.wide_report_one_pass`).
    """
    events = rec.typed_events(read_event_lines(spark, tables_dir), opers=["log", "reg", "opcharge"])
    return wide_report_one_pass(events)


def wide_report_from_event_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report composed from the separately built activity, registration and charge rows."""
    return wide_report(
        activity_daily_from_events(spark, tables_dir),
        reg_summary_from_events(spark, tables_dir),
        charge_daily(spark, tables_dir).select(
            "ROW1",
            "sumcharge",
            "maxchargetime",
            F.lit(None).cast("string").alias("charge"),
            F.lit(None).cast("string").alias("optime"),
            "deviceId",
        ),
        always_default=True,
    )
