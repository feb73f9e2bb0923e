"""Streaming aggregates over the event topic.

Each builder takes a streaming DataFrame of raw records and returns a
started query.  Aggregates without a watermark run in update mode and write
their updated rows to a :class:`ChangeLog`; readers fold the log to the
latest row per key.  No record is dropped for lateness unless a watermark
is asked for (:func:`hourly_charge_windows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from chargestream.functions import charge_key, parse_object, route, salted_row_key, user_key
from chargestream.functions.timetext import day_text, text_date
from chargestream.operators import records as rec
from chargestream.streaming.changelog import ChangeLog, foreach_batch_to


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, trigger: str, mode: str = "update") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def deduplicated(stream: DataFrame, dedup: bool = True) -> DataFrame:
    """Each record id once across the whole stream (state kept in the checkpoint).

    With ``dedup=False`` the stream is returned as it is: right for Kafka,
    whose source never delivers one (topic, partition, offset) twice, and
    saves keeping every record id in state.  Topic dumps read as files can
    repeat records and need the default.
    """
    return stream.dropDuplicates(rec.RECORD_ID) if dedup else stream


ROUTE_COUNT_SCHEMA = StructType([StructField("route", StringType()), StructField("n", LongType())])


def route_counts(spark: SparkSession, stream: DataFrame, log_path: str, checkpoint: str, available_now=False, trigger="4 seconds", dedup=True):
    """Running count of marked records per route."""
    routed = deduplicated(rec.marked(stream), dedup).withColumn("route", marked_routes_route())
    agg = routed.groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    log = ChangeLog(spark, log_path, ROUTE_COUNT_SCHEMA)
    return _start(agg, foreach_batch_to(log), checkpoint, available_now, trigger), log


def marked_routes_route():
    return route(parse_object("value"))


DAILY_TOTAL_SCHEMA = StructType(
    [
        StructField("ROW1", StringType()),
        StructField("sumcharge", LongType()),
        StructField("maxchargetime", StringType()),
        StructField("n_charges", LongType()),
    ]
)


def daily_charge_totals(spark: SparkSession, stream: DataFrame, log_path: str, checkpoint: str, available_now=False, trigger="4 seconds", dedup=True):
    """Daily charge totals per user kept in the stream's own state; updated keys are logged each batch."""
    valid = rec.charge_records(deduplicated(stream, dedup), dedup=False)
    agg = valid.groupBy(user_key("gid", "sid", "usid").alias("user"), "stat_date").agg(
        F.sum(F.col("charge").cast("bigint")).alias("sumcharge"),
        F.max("optime").alias("maxchargetime"),
        F.count(F.lit(1)).alias("n_charges"),
    )

    def keyed(batch: DataFrame) -> DataFrame:
        return batch.select(
            salted_row_key("user", charge_key("user", F.date_format("stat_date", "yyyy-MM-dd"))).alias("ROW1"),
            "sumcharge",
            "maxchargetime",
            "n_charges",
        )

    log = ChangeLog(spark, log_path, DAILY_TOTAL_SCHEMA)
    return _start(agg, foreach_batch_to(log, keyed), checkpoint, available_now, trigger), log


HOURLY_USER_SCHEMA = StructType(
    [
        StructField("gid", StringType()),
        StructField("hour", TimestampType()),
        StructField("user_key", StringType()),
        StructField("n", LongType()),
    ]
)


def utc_hour(time: str) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def hourly_active_users(spark: SparkSession, stream: DataFrame, log_path: str, checkpoint: str, available_now=False, trigger="4 seconds", dedup=True):
    """Per gid, event hour and user: record counts kept in state (late records included)."""
    ev = rec.typed_events(deduplicated(stream, dedup), dedup=False)
    agg = ev.groupBy(
        "gid", utc_hour("event_time").alias("hour"), user_key("gid", "sid", "usid").alias("user_key")
    ).agg(F.count(F.lit(1)).alias("n"))
    log = ChangeLog(spark, log_path, HOURLY_USER_SCHEMA)
    return _start(agg, foreach_batch_to(log), checkpoint, available_now, trigger), log


def fold_hourly_active_users(log: ChangeLog) -> DataFrame:
    return (
        log.latest(["gid", "hour", "user_key"])
        .groupBy("gid", "hour")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("n"))
    )


HOT_KEY_SCHEMA = StructType(
    [StructField("hour", TimestampType()), StructField("key", StringType()), StructField("n", LongType())]
)


def hot_keys(spark: SparkSession, stream: DataFrame, log_path: str, checkpoint: str, available_now=False, trigger="4 seconds", dedup=True):
    """Per arrival hour and message key: record counts kept in state."""
    d = deduplicated(stream, dedup).where(F.col("key").isNotNull())
    agg = d.groupBy(utc_hour("kafka_ts").alias("hour"), "key").agg(F.count(F.lit(1)).alias("n"))
    log = ChangeLog(spark, log_path, HOT_KEY_SCHEMA)
    return _start(agg, foreach_batch_to(log), checkpoint, available_now, trigger), log


def fold_hot_keys(log: ChangeLog, min_share: float = 0.05) -> DataFrame:
    """Keys carrying at least ``min_share`` of their hour's records (exact counts)."""
    latest = log.latest(["hour", "key"])
    totals = latest.groupBy("hour").agg(F.sum("n").alias("hour_total"))
    return latest.join(totals, "hour").where(F.col("n") >= F.col("hour_total") * min_share).select(
        "hour", "key", "n", "hour_total"
    )


CHARGE_WINDOW_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("gid", StringType()),
        StructField("revenue", LongType()),
        StructField("n_charges", LongType()),
    ]
)


def hourly_charge_windows(
    spark: SparkSession, stream: DataFrame, log_path: str, checkpoint: str, delay: str = "2 hours", available_now=False, trigger="4 seconds"
):
    """Hourly charge sums per gid by event time; records later than ``delay`` behind the watermark are dropped.

    Each batch logs the windows that it changed, so a window can be read while
    it is still open, and the last ones are there when the stream ends.
    """
    valid = rec.charge_records(stream, dedup=False).withWatermark("event_time", delay)
    valid = valid.dropDuplicatesWithinWatermark(rec.RECORD_ID)
    agg = valid.groupBy(F.window("event_time", "1 hour").alias("w"), "gid").agg(
        F.sum(F.col("charge").cast("bigint")).alias("revenue"), F.count(F.lit(1)).alias("n_charges")
    )
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "gid", "revenue", "n_charges"
    )
    log = ChangeLog(spark, log_path, CHARGE_WINDOW_SCHEMA)
    return _start(out, foreach_batch_to(log), checkpoint, available_now, trigger), log


def charge_enrichment(
    stream: DataFrame, reg: DataFrame, path: str, checkpoint: str, available_now=False, trigger="4 seconds", dedup=True
) -> StreamingQuery:
    """Every valid charge with its payer's stored registration, written once as Parquet files under ``path``.

    ``reg`` is read anew for each micro-batch.  A charge whose user has no
    registration stays, with NULL registration columns.  The file sink and the
    checkpoint make the output exactly once across restarts; no record is
    dropped for lateness.
    """
    charges = rec.charge_records(deduplicated(stream, dedup), dedup=False).select(
        "partition", "offset", salted_row_key(user_key("gid", "sid", "usid")).alias("user_row1"), "stat_date", "charge"
    )
    users = reg.select(F.col("ROW1").alias("user_row1"), F.lit(True).alias("known"), "channelid", "account", F.col("optime").alias("reg_optime"))
    out = charges.join(users, "user_row1", "left").select(
        "partition", "offset", "user_row1", "stat_date", "charge",
        F.coalesce("known", F.lit(False)).alias("registered"), "channelid", "account",
        F.datediff("stat_date", text_date(day_text("reg_optime"))).alias("days_since_reg"),
    )
    w = out.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def route_split(stream: DataFrame, path: str, checkpoint: str, available_now=False, trigger="4 seconds") -> StreamingQuery:
    """One Parquet folder per route under ``path``; route ``error`` is the dead-letter folder."""
    d = deduplicated(rec.marked(stream)).withColumn("route", marked_routes_route())
    out = d.select("partition", "offset", "kafka_ts", "value", "route")
    w = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("route")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def console_preview(stream: DataFrame, checkpoint: str, rows: int = 10, available_now=False, trigger="4 seconds", keep_path: str | None = None):
    """Print the first ``rows`` event values of each micro-batch; optionally keep them under ``keep_path``."""

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.select("value").limit(rows)
        head.show(rows, truncate=False)
        if keep_path:
            head.write.mode("overwrite").parquet(f"{keep_path}/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()
