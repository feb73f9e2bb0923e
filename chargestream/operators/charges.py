"""Charge totals per user and calendar day.

All inputs are valid charge records from :func:`records.charge_records`.
Aggregations use Spark's partial (map-side) aggregation, so a hot user or
day only sends one partial row per task through the shuffle.  The salted
row key's hash is computed after aggregation, once per key, not per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargestream.functions import charge_key, salted_row_key, strict_long, user_key
from chargestream.functions.timetext import day_text

# Ordering that decides the latest record of a key: time text, then arrival, then position.
LATEST_ORDER = ["optime", "kafka_ts", "partition", "offset"]


def latest_order():
    return F.struct(*[F.col(c) for c in LATEST_ORDER])


def with_charge_key(records: DataFrame) -> DataFrame:
    """Add ``user_key`` (gid_sid_usid), ``day`` and ``charge_key`` (user_key.day)."""
    return (
        records.withColumn("user_key", user_key("gid", "sid", "usid"))
        .withColumn("day", day_text("optime"))
        .withColumn("charge_key", charge_key("user_key", "day"))
    )


def daily_totals(records: DataFrame) -> DataFrame:
    """One row per row key: user key text and day.  Ids that spell the same key are one user.

    Columns: ROW1, gid, sid, usid, stat_date, sumcharge (bigint),
    maxchargetime, n_charges, deviceId, optime and charge of the latest record
    (``last_optime``, ``last_charge``).
    """
    agg = records.groupBy(user_key("gid", "sid", "usid").alias("user"), "stat_date").agg(
        F.sum(F.col("charge").cast("bigint")).alias("sumcharge"),
        F.max("optime").alias("maxchargetime"),
        F.count(F.lit(1)).alias("n_charges"),
        F.max_by(F.struct("deviceId", "optime", "charge", "gid", "sid", "usid"), latest_order()).alias("latest"),
    )
    return agg.select(
        salted_row_key("user", charge_key("user", F.date_format("stat_date", "yyyy-MM-dd"))).alias("ROW1"),
        "latest.gid",
        "latest.sid",
        "latest.usid",
        "stat_date",
        "sumcharge",
        "maxchargetime",
        "n_charges",
        F.col("latest.deviceId").alias("deviceId"),
        F.col("latest.optime").alias("last_optime"),
        F.col("latest.charge").alias("last_charge"),
    )


def running_totals(records: DataFrame, bucket_chars: int = 16) -> DataFrame:
    """Running charge total of each charge key after every record, in event order.

    Order within a key: optime, kafka_ts, partition, offset.  To keep a hot
    key from landing in one task, each key is split into time buckets (the
    first ``bucket_chars`` characters of optime; 16 = one minute).  Running
    sums are computed per bucket, bucket totals are prefix-summed per key on
    the small aggregated table, and the offsets are joined back.
    """
    df = with_charge_key(records).withColumn("bucket", F.substring("optime", 1, bucket_chars))
    in_bucket = Window.partitionBy("charge_key", "bucket").orderBy(*LATEST_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.select(
        "partition",
        "offset",
        "charge_key",
        "bucket",
        "charge",
        F.sum(F.col("charge").cast("bigint")).over(in_bucket).alias("local_total"),
        F.count(F.lit(1)).over(in_bucket).alias("local_seq"),
    )
    buckets = df.groupBy("charge_key", "bucket").agg(
        F.sum(F.col("charge").cast("bigint")).alias("b_sum"), F.count(F.lit(1)).alias("b_n")
    )
    before = Window.partitionBy("charge_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "charge_key",
        "bucket",
        F.coalesce(F.sum("b_sum").over(before), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("b_n").over(before), F.lit(0)).alias("n_before"),
    )
    return local.join(offsets, ["charge_key", "bucket"]).select(
        "partition",
        "offset",
        "charge_key",
        "charge",
        (F.col("n_before") + F.col("local_seq")).cast("bigint").alias("seq_in_key"),
        (F.col("sum_before") + F.col("local_total")).cast("bigint").alias("running_total"),
    )


def latest_attrs(records: DataFrame) -> DataFrame:
    """Per charge key, optime, deviceId and charge of the latest record."""
    latest = (
        with_charge_key(records)
        .groupBy("charge_key")
        .agg(F.max_by(F.struct("optime", "deviceId", "charge"), latest_order()).alias("l"))
    )
    return latest.select(
        "charge_key",
        F.col("l.optime").alias("optime"),
        F.col("l.deviceId").alias("deviceId"),
        F.col("l.charge").alias("last_charge"),
    )


def stored_total(col) -> object:
    """A stored total cell read as a 64-bit integer; 0 when NULL or not integer text."""
    return F.coalesce(strict_long(col), F.lit(0).cast("bigint"))


def merge_prior(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Merge a batch's daily sums into stored prior totals, for the keys the batch touches.

    ``batch`` is :func:`daily_totals` output; ``store`` has ``ROW1, sumcharge,
    maxchargetime``.  Left join on ROW1 (AQE turns it into a broadcast join
    at run time when the measured store side is small).
    """
    prior = store.select(
        "ROW1",
        F.col("sumcharge").alias("stored_sum"),
        F.col("maxchargetime").alias("stored_max"),
        F.lit(True).alias("had_prior"),
    )
    j = batch.select("ROW1", F.col("sumcharge").alias("batch_sum"), F.col("maxchargetime").alias("batch_max")).join(
        prior, "ROW1", "left"
    )
    prior_sum = stored_total(F.col("stored_sum"))
    return j.select(
        "ROW1",
        prior_sum.alias("prior_sumcharge"),
        "batch_sum",
        (prior_sum + F.col("batch_sum")).alias("sumcharge"),
        F.coalesce(F.col("had_prior"), F.lit(False)).alias("had_prior"),
        F.greatest("stored_max", "batch_max").alias("maxchargetime"),
    )


def selfjoin_fanout(batch: DataFrame, store: DataFrame) -> DataFrame:
    """The total a per-key self join of n records produces, beside the correct total.

    Joining the n records of a key with themselves yields n*n rows, and a
    running sum over them ends at ``prior + n*s``.  Computed in closed form
    from ``n`` and ``s``; the n*n rows are never built.
    """
    prior = store.select("ROW1", stored_total(F.col("sumcharge")).alias("prior"))
    j = batch.select("ROW1", F.col("n_charges").alias("n"), F.col("sumcharge").alias("s")).join(prior, "ROW1", "left")
    p = F.coalesce(F.col("prior"), F.lit(0).cast("bigint"))
    return j.select(
        "ROW1",
        "n",
        "s",
        (F.col("n") * F.col("n")).alias("joined_rows"),
        p.alias("prior"),
        (p + F.col("n") * F.col("s")).alias("literal_total"),
        (p + F.col("s")).alias("correct_total"),
    )


def lookup_default(requested: DataFrame, store: DataFrame, key: str = "ROW1") -> DataFrame:
    """Stored total for each requested key, 0 when the row is absent or the cell is unreadable."""
    keys = requested.select(key).distinct()
    found = store.select(key, F.col("sumcharge").alias("cell"), F.lit(True).alias("found"))
    return keys.join(found, key, "left").select(
        key,
        stored_total(F.col("cell")).alias("sumcharge"),
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
    )


def packed_payload(records: DataFrame) -> DataFrame:
    """Pack ``charge|optime|deviceId`` into one text and split it back into its first three pieces."""
    payload = F.concat_ws("|", F.col("charge").cast("string"), F.col("optime"), F.coalesce("deviceId", F.lit("")))
    parts = F.split(F.col("payload"), r"\|")
    return records.select("partition", "offset", payload.alias("payload")).select(
        "partition",
        "offset",
        "payload",
        F.coalesce(F.get(parts, 0), F.lit("")).alias("part1"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("part2"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("part3"),
    )
