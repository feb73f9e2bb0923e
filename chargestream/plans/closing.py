"""Revenue booked per day for accounting, where closed days never change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.functions.timetext import utc_date
from chargestream.operators import ledger
from chargestream.operators import records as rec
from chargestream.plans.refresh import TableSet
from chargestream.plans.versions import work_root
from chargestream.scratch import stored
from chargestream.sources import read_event_lines

SUMS = ("revenue", "n_adjustments", "adjustments")
BOOKED_SCHEMA = "gid string, book_date date, revenue long, n_adjustments long, adjustments long, booked long"


def closed_on_arrival(open_hours: int) -> Column:
    """Whether a charge's day had ended at least ``open_hours`` before the record arrived (UTC)."""
    close = (F.unix_date("stat_date").cast("long") + 1) * 86_400 + open_hours * 3600
    return F.unix_micros("kafka_ts") >= close * 1_000_000


def close_revenue(spark: SparkSession, lines: DataFrame, root: str, open_hours: int = 24) -> DataFrame:
    """Book the charges of ``lines`` that are not booked yet and return all booked days.

    A charge counts on its own day while that is open, and afterwards as an
    adjustment on the day it arrives.  The arrival time alone decides, so runs
    over any parts of the topic come to the same result.  Sums and the ledger
    of booked charges are published together, so no charge is booked twice.
    """
    tables = TableSet(spark, root)
    before = tables.read("booked_days") if tables.current else spark.createDataFrame([], BOOKED_SCHEMA)
    applied = tables.read("booked_charges") if tables.current else spark.createDataFrame([], ledger.LEDGER_SCHEMA)
    narrow = rec.charge_records(lines).select(*rec.RECORD_ID, "kafka_ts", "gid", "stat_date", "charge")
    charges = stored(narrow, "charges-to-book")
    late, amount = closed_on_arrival(open_hours), F.col("charge").cast("long")
    new = ledger.not_applied(charges, applied).select(
        "gid",
        F.when(late, utc_date("kafka_ts")).otherwise(F.col("stat_date")).alias("book_date"),
        F.when(late, 0).otherwise(amount).alias("revenue"),
        late.cast("long").alias("n_adjustments"),
        F.when(late, amount).otherwise(0).alias("adjustments"),
    )
    days = before.drop("booked").unionByName(new).groupBy("gid", "book_date").agg(*[F.sum(c).alias(c) for c in SUMS])
    booked = tables.write("booked_days", days.withColumn("booked", F.col("revenue") + F.col("adjustments")))
    tables.write("booked_charges", ledger.with_applied(applied, charges))
    tables.publish()
    return booked


def revenue_close_job(spark: SparkSession, tables_dir: str, open_hours: int = 24, root: str | None = None) -> DataFrame:
    """Book the topic's charges; ``root`` keeps the booked days from run to run."""
    return close_revenue(spark, read_event_lines(spark, tables_dir), root or work_root(spark), open_hours)
