"""Running totals inside groups of any size.

One window over a whole group would sort that group in one task.  Here a group
is dealt over buckets by a hash of its row key: a small window over the bucket
totals gives each bucket its base, and a window inside each bucket does the
rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, group: str, key: Column, size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its group.

    Rows follow a hash of ``key``, so the order is random but repeatable; rows
    with equal keys take any order among themselves.  With ``size`` 1 the
    column is a gapless position from 0.  A NULL group is a group.
    """
    rows = rows.withColumns({"_key": key, "_size": size.cast("long"), "_hash": F.xxhash64(key, F.lit("order"))})
    # Window and join share this one key, so whole rows move once.  Structs are equal where both hold NULL.
    bucket = F.pmod("_hash", F.lit(BUCKETS)).cast("int")
    rows = rows.withColumn("_bucket", F.struct(F.col(group).alias("group"), bucket.alias("number")))
    totals = rows.groupBy("_bucket").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy("_bucket.group").orderBy("_bucket.number").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_bucket").orderBy("_hash", "_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    joined = rows.join(bases, "_bucket").withColumn(name, F.col("_base") + F.col("_inside"))
    return joined.drop("_key", "_size", "_hash", "_bucket", "_base", "_inside")
