"""Queries on daily charge totals and the stored charge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import epoch_deciseconds, masked_java_hash, strict_long
from chargestream.operators import charges as ch
from chargestream.operators import records as rec
from chargestream.sources import read_event_lines, read_table


def daily_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.daily_totals(rec.charge_records(read_event_lines(spark, tables_dir)))


def charge_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily charge totals per user with the salted row key, latest time and latest device."""
    return daily_from_topic(spark, tables_dir).select(
        "ROW1", "gid", "sid", "usid", "stat_date", "sumcharge", "maxchargetime", "n_charges", "deviceId"
    )


def charge_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each charge key after every valid record, in event order."""
    return ch.running_totals(rec.charge_records(read_event_lines(spark, tables_dir)))


def charge_latest_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest optime, deviceId and charge of each charge key."""
    return ch.latest_attrs(rec.charge_records(read_event_lines(spark, tables_dir)))


def charge_prior_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's daily sums merged into the stored prior totals of the keys it touches."""
    return ch.merge_prior(daily_from_topic(spark, tables_dir), read_table(spark, tables_dir, "charge_store"))


def charge_selfjoin_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal self-join total ``prior + n*s`` beside the correct ``prior + s``."""
    return ch.selfjoin_fanout(daily_from_topic(spark, tables_dir), read_table(spark, tables_dir, "charge_store"))


def keyed_lookup_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored charge total for every activity row key, 0 when absent."""
    return ch.lookup_default(read_table(spark, tables_dir, "active_store"), read_table(spark, tables_dir, "charge_store"))


def epoch_deciseconds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored charge times as epoch deciseconds, with and without the 12-hour quirk."""
    cs = read_table(spark, tables_dir, "charge_store")
    return cs.select(
        "ROW1",
        "optime",
        epoch_deciseconds("optime", twelve_hour=True).alias("epoch_ds"),
        epoch_deciseconds("optime", twelve_hour=False).alias("epoch_ds_24h"),
    )


def java_string_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java string hash of every user prefix in the charge and registration stores, checked against the stored one."""
    rows = read_table(spark, tables_dir, "charge_store").select("ROW1").unionByName(
        read_table(spark, tables_dir, "reg_store").select("ROW1")
    )
    after = F.expr("substring(ROW1, instr(ROW1, '|') + 1)")
    prefixes = rows.where(F.instr("ROW1", "|") > 0).select(
        F.substring_index(after, ".", 1).alias("prefix"),
        F.substring_index("ROW1", "|", 1).alias("stored_hash"),
    )
    per = prefixes.groupBy("prefix").agg(F.min("stored_hash").alias("stored_hash"))
    h = masked_java_hash("prefix")
    return per.select("prefix", h.alias("h"), "stored_hash", (h.cast("string") == F.col("stored_hash")).alias("matches"))


def charge_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily totals against totals recomputed from the topic, classified."""
    stored = read_table(spark, tables_dir, "charge_store").select(
        "ROW1", strict_long("sumcharge").alias("stored"), F.lit(True).alias("_s")
    )
    recomputed = daily_from_topic(spark, tables_dir).select(
        "ROW1", F.col("sumcharge").alias("recomputed"), F.lit(True).alias("_e")
    )
    j = stored.join(recomputed, "ROW1", "full_outer")
    status = (
        F.when(F.col("_e").isNull(), "store_only")
        .when(F.col("_s").isNull(), "events_only")
        .when(F.col("stored").isNull(), "unreadable")
        .when(F.col("stored") == F.col("recomputed"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "ROW1", "stored", "recomputed", (F.col("stored") - F.col("recomputed")).alias("diff"), status.alias("status")
    )
