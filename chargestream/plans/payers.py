"""Distinct paying users over any range of days, from small stored sketches.

Each game and day has a HyperLogLog sketch of its payers.  Sketches of several
days merge into one that counts a user once, and merging the same users twice
changes nothing.  So an update only appends sketches of the days its records
belong to: it reads no older ones, and records may be delivered again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargestream.functions import user_key
from chargestream.operators import records as rec
from chargestream.plans.versions import work_root
from chargestream.sources import read_event_lines

# 2^14 registers: a standard error of 0.8 % in at most 16 KB per game and day.
SKETCH_BITS = 14
SKETCHES_SCHEMA = "gid string, payers binary, stat_date date"


def add_payers(lines: DataFrame, path: str) -> None:
    """Append one sketch per game and day that ``lines`` hold valid charges of."""
    charges = rec.charge_records(lines, dedup=False).withColumn("user", user_key("gid", "sid", "usid"))
    sketches = charges.groupBy("gid", "stat_date").agg(F.hll_sketch_agg("user", SKETCH_BITS).alias("payers"))
    sketches.write.mode("append").partitionBy("stat_date").parquet(path)


def payers_of_ranges(spark: SparkSession, path: str, lengths: Sequence[int]) -> DataFrame:
    """``gid, last_day, n_days, payers`` for each day with charges and each length, from the sketches alone."""
    if not lengths or min(lengths) < 1:
        raise ValueError("lengths must be one or more whole numbers of days")
    stored = spark.read.schema(SKETCHES_SCHEMA).parquet(path)
    days = stored.groupBy("gid", "stat_date").agg(F.hll_union_agg("payers").alias("payers"))
    of_game = Window.partitionBy("gid").orderBy(F.unix_date("stat_date"))
    counts = [
        F.struct(
            F.lit(n).alias("n_days"),
            F.hll_sketch_estimate(F.hll_union_agg("payers").over(of_game.rangeBetween(1 - n, 0))).cast("double").alias("payers"),
        )
        for n in dict.fromkeys(lengths)
    ]
    return days.select("gid", F.col("stat_date").alias("last_day"), F.array(*counts).alias("counts")).selectExpr(
        "gid", "last_day", "inline(counts)"
    )


def payers_over_days(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = (7, 30), path: str | None = None) -> DataFrame:
    """Add the topic's payers to the sketches under ``path`` and count those of the last ``lengths`` days."""
    path = path or f"{work_root(spark)}/daily_payers"
    add_payers(read_event_lines(spark, tables_dir), path)
    return payers_of_ranges(spark, path, lengths)
