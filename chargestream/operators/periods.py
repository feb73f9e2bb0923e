"""Runs of equal values per key, with the times they were valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(records: DataFrame, key: str, value: str, time: str, ties: Sequence[str]) -> DataFrame:
    """``key, period_no, value, valid_from, valid_to, is_current, n_records`` of each run of equal values.

    A key's records follow ``time``, then ``ties``, which must tell all of them
    apart; none of these columns nor ``value`` may be NULL.  A run ends where
    the next one begins, and the last one has no end.

    A key's records are split by minute.  Runs are found inside each minute; a
    window over one row per minute then numbers them and finds those that go
    on in the next minute.  So a key with most of the records is many tasks.
    """
    minute = Window.partitionBy("k", "minute")
    order = minute.orderBy("at", *[f"tie{i}" for i in range(len(ties))])
    rows = records.select(
        F.col(key).alias("k"),
        F.date_trunc("minute", F.col(time)).alias("minute"),
        F.col(value).alias("v"),
        F.col(time).alias("at"),
        *[F.col(t).alias(f"tie{i}") for i, t in enumerate(ties)],
    )
    changed = F.coalesce((F.lag("v").over(order) != F.col("v")).cast("long"), F.lit(0))
    numbered = rows.withColumn("changed", changed).withColumn(
        "run", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy("k", "minute", "run").agg(F.min("v").alias("v"), F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))

    minutes = runs.groupBy("k", "minute").agg(
        F.min_by("v", "run").alias("first"), F.max_by("v", "run").alias("last"), F.max("run").alias("changes"), F.min("start").alias("begin")
    )
    by_time = Window.partitionBy("k").orderBy("minute")
    opens = F.coalesce((F.lag("last").over(by_time) != F.col("first")).cast("long"), F.lit(1))
    minutes = minutes.withColumn("opens", opens).select(
        "k",
        "minute",
        # The number of the minute's first run: all runs up to this minute's end, less those that begin later in it.
        (F.sum(F.col("opens") + F.col("changes")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)) - F.col("changes")).alias("base"),
        F.when(F.lead("first").over(by_time) != F.col("last"), F.lead("begin").over(by_time)).alias("next_minute"),
    )
    ends = F.lead("start").over(minute.orderBy("run"))
    parts = runs.withColumn("next_run", ends).join(minutes, ["k", "minute"])
    periods = parts.groupBy("k", (F.col("base") + F.col("run")).alias("period_no")).agg(
        F.min("v").alias("v"),
        F.min("start").alias("valid_from"),
        F.max(F.coalesce("next_run", "next_minute")).alias("valid_to"),  # only a period's last part has one
        F.sum("n").alias("n_records"),
    )
    return periods.select(
        F.col("k").alias(key),
        "period_no",
        F.col("v").alias(value),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "n_records",
    )
