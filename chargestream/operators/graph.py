"""Connected components as DataFrame joins and aggregates.

``connected_components`` alternates two steps until the edges stop changing
(Kiveris et al., "Connected Components in MapReduce and Beyond"):

* large star: every node hands its larger neighbours to the smallest node it
  knows;
* small star: every node hands its smaller neighbours, and itself, to the
  smallest of them.

Both keep the components and pull nodes towards the smallest one, so the
number of rounds grows with the logarithm of the longest chain, and there is
no limit on it.  Each round is stored in the shared checkpoint folder; only a
count and a checksum of the edges reach the driver.  A hub with very many
edges is a skewed join key, which adaptive execution splits; its minimum is
aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargestream.scratch import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
    return both.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(low, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.withColumnRenamed("low", "dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node on an edge; ``component`` is its smallest reachable node.

    The first two columns of ``edges`` are the ends of undirected links.
    NULL ends, self links and repeated links are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    current = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct(), "edges"
    )
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "edges")
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def components(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Label every user with the smallest user key of its component.

    ``edges``: ``user, attr`` (no NULLs), users who share an attribute value
    are linked; ``users``: ``user`` (all users, including those without
    edges).  Returns ``user, label``.
    """
    edges = edges.select("user", "attr").distinct()
    first = edges.groupBy("attr").agg(F.min("user").alias("first"))
    labels = connected_components(edges.join(first, "attr").select("user", "first"))
    return (
        users.select("user")
        .distinct()
        .join(labels.withColumnRenamed("node", "user"), "user", "left")
        .select("user", F.coalesce("component", "user").alias("label"))
    )


def group_sizes(labels: DataFrame) -> DataFrame:
    """Add ``group_size`` (users sharing the label); one aggregate joined back."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("user").alias("user_key"), F.col("label").alias("group_id"), "group_size"
    )
