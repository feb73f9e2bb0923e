"""Which records of the topic a job has applied already, in one bit for each.

A row covers 64 neighbouring offsets of a partition, so the ledger of a
billion records takes some hundred megabytes, and a look-up is one join on
narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = "topic string, partition int, block long, bits long"
_PLACE = ["topic", "partition", "block"]


def _marked(records: DataFrame) -> DataFrame:
    return records.withColumns({"block": F.shiftright("offset", 6), "bit": F.expr("shiftleft(1L, cast(offset & 63 as int))")})


def not_applied(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """The records (``topic, partition, offset`` and others) that the ledger does not hold."""
    found = _marked(records).join(ledger.select(*_PLACE, "bits"), _PLACE, "left")
    return found.where(F.coalesce("bits", F.lit(0)).bitwiseAND(F.col("bit")) == 0).select(records.columns)


def with_applied(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """The ledger with these records added; records that it holds already change nothing."""
    new = _marked(records).select(*_PLACE, F.col("bit").alias("bits"))
    return ledger.select(*_PLACE, "bits").unionByName(new).groupBy(*_PLACE).agg(F.bit_or("bits").alias("bits"))
