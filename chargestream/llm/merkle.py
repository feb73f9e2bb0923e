"""A dataset's Merkle manifest: one hash for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group stand in order of their key, and
eight neighbours at a time become one node, level by level, until the group's
subroot is left; the subroots form one more tree of the same kind, whose top
is the root.  Anyone who holds a row, its proof and the root can tell whether
the row has changed, without the other rows.

A level is one pass of window functions: lags and leads of fixed offsets,
masked by the node's slot and the length of its run, give each node its
siblings, and the first node of a run hashes its parent.  Windows hold at most
``BLOCK`` neighbours, a multiple of the fan-out, so no group stands in one
task.  Going down again, each node hands its path to its children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargestream.scratch import stored
from chargestream.sources import read_table

FANOUT = 8
BLOCK = FANOUT**3
NODE = ("tree", "place", "size", "hash")


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field_text(value: Column) -> Column:
    """``-`` for NULL, else the value's length in UTF-8 bytes, a colon and the value; so no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_leaf(columns: Sequence[Column]) -> Column:
    """The leaf of a row: the digest of its fields in the given order."""
    return digest(*[field_text(c) for c in columns])


def in_order(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 without gaps in order of ``keys``, and ``size``, the number of nodes, within each ``tree``.

    Rows are sorted by ranges, which may cut a tree anywhere; the few counts
    per range then give each range its first place.
    """
    by = ["tree", *keys]
    ranges = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    ranges = stored(ranges.withColumn("range", F.shiftright("row", 33)), "ordered-leaves")
    counts = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("base"),
        F.sum("n").over(tree).alias("size"),
    )
    return ranges.join(bases, ["tree", "range"]).withColumn("place", F.col("row") + F.col("base")).drop("row", "range", "base")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``: the hashes before and after the node in its run, joined."""
    run = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.pmod("place", F.lit(FANOUT))
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("hash", k).over(run)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(run)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _parents(level: DataFrame) -> DataFrame:
    """One node per run.  A node that is alone in its tree is the tree's top already and stays as it is."""
    return level.where(F.pmod("place", F.lit(FANOUT)) == 0).select(
        "tree",
        F.floor(F.col("place") / FANOUT).alias("place"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.when(F.col("size") > 1, digest(F.col("hash"), F.col("right"))).otherwise(F.col("hash")).alias("hash"),
    )


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the tops, each with its nodes' siblings, and the tops themselves (``tree, place, size, hash``)."""
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(stored(_with_siblings(nodes), "merkle-level"))
        nodes, largest = _parents(levels[-1]), -(-largest // FANOUT)
    return levels, stored(nodes, "merkle-tops")


def descend(levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with each column of ``tops`` that is not a node's own, ``path`` extended by the way up.

    ``path`` lists, from the leaf upwards, the siblings to the left and right.
    """
    given = [c for c in tops.columns if c not in (*NODE, "path")]
    for level in reversed(levels):
        above = tops.select("tree", F.col("place").alias("parent"), *given, "path")
        step = F.array(F.struct("left", "right"))
        rows = level.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "parent"])
        rows = rows.withColumn("path", F.when(F.col("size") > 1, F.concat(step, "path")).otherwise(F.col("path")))
        tops = rows.drop("parent", "left", "right")
    return tops


def manifest(leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path`` for each row.

    ``leaves`` holds ``tree`` (the group's name as text, NULL being a group of
    its own), ``hash`` and any other columns under names not used here.
    Within a group, leaves stand in order of ``keys``, NULL first; groups are
    ordered by name, bytewise, NULL first.  Leaves with equal keys are ordered
    by their hash, so repeated rows change no result.  Without leaves the
    result is empty.
    """
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # keeps the order, and NULL apart from an empty name
    levels, subroots = climb(in_order(leaves.withColumn("tree", named), [*keys, "hash"]))
    groups = in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), ["group"])
    upper, top = climb(groups)
    top = top.withColumns({"root": F.col("hash"), "path": F.array().cast("array<struct<left:string,right:string>>")})
    above = descend(upper, top).select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    tops = subroots.join(above, "tree")
    return descend(levels, tops).drop("place", "size", "tree")


def proof(path: Column) -> Column:
    """Digest of all siblings on the way up, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: digest(step.left, node, step.right))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by language, tried on a third of them with changed letters.

    In every third document, chosen by a checksum of its id, A-Z are
    lower-cased after the manifest is made; ``verified`` tells whether the
    row still leads to the root.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    chosen = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(chosen, row_leaf([*fields[:-1], F.translate("text", capitals, capitals.lower())]))
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), row_leaf(fields).alias("hash"), changed.alias("changed"))
    found = manifest(stored(leaves, "leaves"), ["doc_id"]).withColumn(
        "folded_root", folded(F.coalesce("changed", "hash"), F.col("path"))
    )
    return found.select(
        "doc_id",
        F.col("hash").alias("leaf"),
        "subroot",
        "root",
        proof(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
