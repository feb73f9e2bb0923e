"""Streaming jobs run over a folder of topic records until caught up, then read back.

Each function reads ``<tables_dir>/event_lines*.parquet`` as a file stream
(the same plan runs on Kafka through :func:`sources.read_topic_stream`),
processes everything available (``availableNow``), and returns the job's
output table.  Outputs and checkpoints go to a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargestream.operators import records as rec
from chargestream.plans.versions import work_root
from chargestream.schemas import REG_TABLE_SCHEMA
from chargestream.sources import read_event_lines, read_store, read_table, read_topic_stream
from chargestream.streaming import aggregates as agg
from chargestream.streaming.charge_stream import ChargeTable, start_charge_stream


def topic_files(tables_dir: str) -> str:
    """File-stream path of the topic dump in a tables folder."""
    return f"{tables_dir.rstrip('/')}/event_lines*.parquet"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, topic_files(tables_dir))


def _charge_table(spark: SparkSession, tables_dir: str) -> ChargeTable:
    root = work_root(spark)
    q = start_charge_stream(
        spark,
        topic_files(tables_dir),
        f"{root}/charge_table",
        f"{root}/checkpoint",
        initial=read_table(spark, tables_dir, "charge_store"),
        available_now=True,
    )
    run_to_end(q)
    return ChargeTable(spark, f"{root}/charge_table")


def charge_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily charge table after the whole topic streamed through, starting from charge_store."""
    return _charge_table(spark, tables_dir).current()


def charge_stream_compaction(
    spark: SparkSession, tables_dir: str, batches: int = 4, intervals: Sequence[int] = (0, 2)
) -> DataFrame:
    """Seconds that each micro-batch takes as the change log grows, by snapshot interval (0: never).

    The topic is cut into spans of arrival time of equal length, and each is
    merged into the stored charge table in turn.  The batch that publishes a
    snapshot includes its cost.
    """
    lines, store = read_event_lines(spark, tables_dir), read_table(spark, tables_dir, "charge_store")
    arrival = F.unix_micros("kafka_ts")
    low, high = lines.agg(F.min(arrival), F.max(arrival)).first()
    spans = lines.withColumn("span", F.floor((arrival - F.lit(low)) * batches / (F.lit(high) - F.lit(low) + 1)))
    found = []
    for every in intervals:
        table = ChargeTable(spark, f"{work_root(spark)}/charge_table")
        table.ensure(store)
        for batch in range(batches):
            records = rec.distinct_records(spans.where(F.col("span") == batch).drop("span")).persist()
            n, start = records.count(), time.perf_counter()
            table.process_batch(records, batch, every)
            found.append((every, batch, n, time.perf_counter() - start))
            records.unpersist()
    return spark.createDataFrame(found, "snapshot_every int, batch_id long, records long, seconds double")


def charge_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows each micro-batch of the charge stream changed, tagged with its batch id."""
    return _charge_table(spark, tables_dir).log.read()


def stream_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark)
    q, log = agg.route_counts(spark, _stream(spark, tables_dir), f"{root}/log", f"{root}/checkpoint", available_now=True)
    run_to_end(q)
    return log.latest(["route"])


def stream_daily_charge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark)
    q, log = agg.daily_charge_totals(spark, _stream(spark, tables_dir), f"{root}/log", f"{root}/checkpoint", available_now=True)
    run_to_end(q)
    return log.latest(["ROW1"])


def stream_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark)
    q, log = agg.hourly_active_users(spark, _stream(spark, tables_dir), f"{root}/log", f"{root}/checkpoint", available_now=True)
    run_to_end(q)
    return agg.fold_hourly_active_users(log)


def stream_hot_key_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark)
    q, log = agg.hot_keys(spark, _stream(spark, tables_dir), f"{root}/log", f"{root}/checkpoint", available_now=True)
    run_to_end(q)
    return agg.fold_hot_keys(log)


def hourly_charge_windows(spark: SparkSession, tables_dir: str, delay: str = "2 hours") -> DataFrame:
    root = work_root(spark)
    q, log = agg.hourly_charge_windows(
        spark, _stream(spark, tables_dir), f"{root}/log", f"{root}/checkpoint", delay, available_now=True
    )
    run_to_end(q)
    return log.latest(["window_start", "window_end", "gid"])


def charge_enrichment_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of the stream with their payers' stored registrations."""
    root = work_root(spark)
    reg = read_store(spark, tables_dir, "reg_store", REG_TABLE_SCHEMA)
    run_to_end(agg.charge_enrichment(_stream(spark, tables_dir), reg, f"{root}/out", f"{root}/checkpoint", available_now=True))
    schema = (
        "partition int, offset long, user_row1 string, stat_date date, charge int, "
        "registered boolean, channelid string, account string, days_since_reg int"
    )
    return spark.read.schema(schema).parquet(f"{root}/out")


def event_route_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the per-route output folders of the route-split stream."""
    root = work_root(spark)
    q = agg.route_split(_stream(spark, tables_dir), f"{root}/routes", f"{root}/checkpoint", available_now=True)
    run_to_end(q)
    route = F.coalesce("route", F.lit("")).alias("route")  # a folder's empty name is read back as NULL
    schema = "partition int, offset long, kafka_ts timestamp, value string, route string"
    return spark.read.schema(schema).parquet(f"{root}/routes").select("partition", "offset", "kafka_ts", "value", route)


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten values of each micro-batch, printed and kept for inspection."""
    root = work_root(spark)
    q = agg.console_preview(_stream(spark, tables_dir), f"{root}/checkpoint", available_now=True, keep_path=f"{root}/preview")
    run_to_end(q)
    return spark.read.schema("value string, batch_id long").parquet(f"{root}/preview")
