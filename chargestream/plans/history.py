"""Dated history of the devices that each user played on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import user_key
from chargestream.operators import records as rec
from chargestream.operators.periods import value_periods
from chargestream.plans.jobs import append_new_records
from chargestream.plans.versions import VersionedTable, work_root
from chargestream.sources import read_event_lines


def update_device_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Add ``lines`` to the history under ``root`` and return it as published.

    The root keeps one narrow row per record that names a device, so the topic
    is not read again when a late record splits or moves a period.  Records
    given again add nothing, and the order in which they come doesn't matter.
    """
    events = rec.typed_events(lines).where(F.length("deviceId") > 0)
    seen = events.select(*rec.RECORD_ID, "kafka_ts", "stat_date", "event_time", user_key("gid", "sid", "usid").alias("user_key"), "deviceId")
    append_new_records(spark, seen, f"{root}/device_records", "stat_date")
    records = spark.read.schema(seen.schema).parquet(f"{root}/device_records")
    table = VersionedTable(spark, f"{root}/device_history")
    ties = ["kafka_ts", "partition", "offset", "topic"]
    return table.read(table.publish(value_periods(records, "user_key", "deviceId", "event_time", ties)))


def device_history_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the device history up to date from the topic; ``root`` keeps it from run to run."""
    return update_device_history(spark, read_event_lines(spark, tables_dir), root or work_root(spark))
