"""Queries over the raw event topic: reading, routing, validation and delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions import (
    DEFAULT_ROUTES,
    field,
    is_event_time,
    is_object,
    masked_java_hash,
    parse_object,
    route,
    strict_int,
    utc_epoch_seconds,
)
from chargestream.functions.timetext import day_text, text_date
from chargestream.functions.unicode import folded_text
from chargestream.operators import records as rec
from chargestream.operators.analytics import day_restatements
from chargestream.operators.charges import packed_payload, with_charge_key
from chargestream.sources import read_event_lines


def event_source_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered record once, with its position; values unchanged (no filtering)."""
    return rec.distinct_records(read_event_lines(spark, tables_dir))


def event_route(spark: SparkSession, tables_dir: str, routes=DEFAULT_ROUTES) -> DataFrame:
    """Route of every non-null line (copies kept); no marker test."""
    lines = read_event_lines(spark, tables_dir).where(F.col("value").isNotNull())
    return lines.select("partition", "offset", route(parse_object("value"), routes).alias("route"))


def marked_routes(lines: DataFrame, routes=DEFAULT_ROUTES) -> DataFrame:
    """Distinct marked records with their route."""
    m = rec.marked(lines).select("topic", "partition", "offset", "kafka_ts", "value")
    return rec.distinct_records(m).withColumn("route", route(parse_object("value"), routes))


def event_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked records per route, the error and empty routes included."""
    return marked_routes(read_event_lines(spark, tables_dir)).groupBy("route").agg(F.count(F.lit(1)).alias("n"))


def json_valid_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose value is a JSON object (copies kept)."""
    lines = read_event_lines(spark, tables_dir)
    return lines.where(is_object(parse_object("value"))).select("partition", "offset", "value")


def charge_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid charge records as typed rows with their charge key and day."""
    r = with_charge_key(rec.charge_records(read_event_lines(spark, tables_dir)))
    return r.select("partition", "offset", "gid", "sid", "usid", "charge_key", "stat_date", "optime", "charge", "deviceId")


def charge_text_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge field of opcharge objects as text and as a strict 32-bit integer."""
    lines = rec.with_object(read_event_lines(spark, tables_dir))
    df = lines.where(field("obj", "oper") == rec.CHARGE_OPER).select(
        "topic", "partition", "offset", field("obj", "charge").alias("charge_text")
    )
    return rec.distinct_records(df).select("partition", "offset", "charge_text", strict_int("charge_text").alias("charge"))


def charge_key_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite key gid_sid_usid.day of every valid charge record."""
    return with_charge_key(rec.charge_records(read_event_lines(spark, tables_dir))).select("partition", "offset", "charge_key")


def rowkey_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted row key ``H|charge_key`` per distinct charge key, H hashed from the text before the first dot."""
    keys = charge_key_text(spark, tables_dir).select("charge_key").distinct()
    prefix = F.substring_index("charge_key", ".", 1)
    return keys.select("charge_key", F.concat(masked_java_hash(prefix).cast("string"), F.lit("|"), "charge_key").alias("ROW1"))


def packed_payload_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack and split the ``charge|optime|deviceId`` payload of valid charge records."""
    return packed_payload(rec.charge_records(read_event_lines(spark, tables_dir)))


def dead_letter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked records the charge job refuses, with the first reason."""
    return rec.dead_letters(read_event_lines(spark, tables_dir))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused lines per arrival day, route and reason, with their share of that day's marked lines."""
    return rec.dead_letter_summary(read_event_lines(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, with the copy count and whether all copies agree."""
    lines = read_event_lines(spark, tables_dir)
    g = lines.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.coalesce(F.col("value"), F.lit(""))).alias("_nv"),
        F.count_distinct(F.col("value").isNull()).alias("_nn"),
    )
    return g.where(F.col("copies") >= 2).select(
        "topic", "partition", "offset", "copies", ((F.col("_nv") == 1) & (F.col("_nn") == 1)).alias("same_value")
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by shape (null, blank, not_object, object), tbl, oper and marker."""
    lines = rec.distinct_records(read_event_lines(spark, tables_dir).select("topic", "partition", "offset", "value"))
    obj = parse_object("value")
    df = lines.select("value", obj.alias("obj"))
    shape = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("value").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("obj").isNull(), F.lit("not_object"))
        .otherwise(F.lit("object"))
    )
    return df.groupBy(
        shape.alias("shape"),
        field("obj", "tbl").alias("tbl"),
        field("obj", "oper").alias("oper"),
        F.coalesce(F.col("value").contains(rec.DEFAULT_MARKER), F.lit(False)).alias("marked"),
    ).agg(F.count(F.lit(1)).alias("n"))


def user_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids that differ only by case, surrounding blanks or Unicode form."""
    ev = rec.typed_events(read_event_lines(spark, tables_dir), marker=None, require_time=False)
    # Aggregate to distinct (gid, sid, usid) first; normalization then runs once per distinct id.
    per_id = ev.groupBy("gid", "sid", "usid").agg(F.count(F.lit(1)).alias("n"))
    folded = per_id.select(
        F.concat_ws("_", "gid", "sid", "usid").alias("raw"),
        F.concat_ws("_", folded_text("gid"), folded_text("sid"), folded_text("usid")).alias("norm"),
        "n",
    )
    per_raw = folded.groupBy("norm", "raw").agg(F.sum("n").alias("n"))
    g = per_raw.groupBy("norm").agg(
        F.sort_array(F.collect_list("raw")).alias("variants"), F.sum("n").cast("bigint").alias("n_records")
    )
    return g.where(F.size("variants") >= 2)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range and holes, keys, and the top key's share."""
    recs = rec.distinct_records(read_event_lines(spark, tables_dir).select("topic", "partition", "offset", "key"))
    per_key = recs.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("kn"))
    # The top key: highest count, ties to the smallest key; two small aggregates, no per-partition sort.
    best = per_key.groupBy("topic", "partition").agg(F.max("kn").alias("top_n"), F.count(F.lit(1)).alias("n_keys"))
    top = (
        per_key.join(best, ["topic", "partition"])
        .where(F.col("kn") == F.col("top_n"))
        .groupBy("topic", "partition", "top_n", "n_keys")
        .agg(F.min("key").alias("top_key"))
    )
    base = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
    )
    j = base.join(top, ["topic", "partition"], "left")
    return j.select(
        "topic",
        "partition",
        "n",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n")).alias("holes"),
        F.coalesce("n_keys", F.lit(0).cast("bigint")).alias("n_keys"),
        "null_keys",
        "top_key",
        (F.col("top_n") / F.col("n")).alias("top_share"),
    )


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per event day by how late they arrived after their event time."""
    lines = rec.with_object(read_event_lines(spark, tables_dir))
    optime = field("obj", "optime")
    df = lines.where(is_event_time(optime)).select(
        "topic", "partition", "offset", "kafka_ts", optime.alias("optime")
    )
    df = rec.distinct_records(df)
    lag_us = F.unix_micros("kafka_ts") - utc_epoch_seconds("optime") * 1_000_000
    bucket = (
        F.when(F.col("lag_us") < 0, "early")
        .when(F.col("lag_us") < 60 * 1_000_000, "lt_1m")
        .when(F.col("lag_us") < 3600 * 1_000_000, "lt_1h")
        .when(F.col("lag_us") < 86400 * 1_000_000, "lt_1d")
        .otherwise("ge_1d")
    )
    return (
        df.select(text_date(day_text("optime")).alias("stat_date"), lag_us.alias("lag_us"))
        .groupBy("stat_date", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            # whole seconds, truncated toward zero
            F.max(F.when(F.col("lag_us") >= 0, F.floor(F.col("lag_us") / 1_000_000)).otherwise(F.ceil(F.col("lag_us") / 1_000_000))).cast("bigint").alias("max_lag_s"),
        )
    )


def late_day_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: how many later arrival days restated its total, by how much, and when it settled."""
    return day_restatements(rec.charge_records(read_event_lines(spark, tables_dir)))


def late_charge_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: valid charges, how many arrived after the day ended, and their sum."""
    r = rec.charge_records(read_event_lines(spark, tables_dir))
    next_day_start = (F.unix_date("stat_date") + 1).cast("bigint") * 86400 * 1_000_000
    late = F.unix_micros("kafka_ts") >= next_day_start
    c = F.col("charge").cast("bigint")
    return r.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.sum(F.when(late, c)), F.lit(0).cast("bigint")).alias("late_sum"),
        F.sum(c).alias("day_total"),
    )
