"""Similarity join on word shingles: exact Jaccard links by grouped prefixes.

Two shingle sets with a Jaccard similarity of at least ``t`` share a shingle
among the first ``n - ceil(t * n) + 1`` of each, whatever the common order
(Chaudhuri et al.; Xiao et al.).  Here rare shingles come first, so widespread
passages rarely count.

1. Documents with equal sets are one *variant*; variants with equal prefixes
   and size are one *group*, and only groups are indexed.
2. Shingles that stand in the prefix of one group alone are dropped; the
   groups left are expanded to their variants.
3. Two texts' parity signatures, one bit flipped per shingle, never differ in
   more bits than their sets in shingles.  So a pair whose signatures differ
   too much is no link, and only the few sets left in a pair are built again
   and compared.
4. Variants under a shared shingle are not all paired.  Some of them, the
   pivots, meet the others; what they link falls into one component and needs
   no further look.  Where several components remain, many times more pivots
   follow, until every variant has been one.  So large groups of copies cost
   little, and no link between components is missed.

Every step is a join or aggregate over all rows; only a fixed-size table of
shingle frequencies and a fixed-size bit map go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.words import distinct_shingles, mix
from chargestream.llm.workers import frugal
from chargestream.operators.graph import connected_components
from chargestream.scratch import stored
from chargestream.sources import read_table

FREQUENCY_BITS = 18
MAP_BITS = 26
FIRST_PIVOTS, MORE_PIVOTS = 2, 16
BLOCK_DOCS = 200  # texts hashed at once; bounds the memory of a Python worker


def _rows(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of each text that has words, a few texts at a time."""
    for lo in range(0, len(column), BLOCK_DOCS):
        hashes, bounds = distinct_shingles(column.slice(lo, BLOCK_DOCS), width)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b > a:
                yield lo + i, hashes[a:b]


def _variant(own: np.ndarray) -> int:
    """A number for a shingle set: equal sets have equal numbers."""
    return int(mix(own ^ np.uint64(0x5BD1E995)).sum().astype(np.int64))


def _parity(own: np.ndarray) -> bytes:
    """One bit for each shingle, flipped, in as many 64-bit words as the set's size needs; a power of two."""
    bits = max(64, 1 << (len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Over all texts, how many sets hold a shingle of each hash bucket."""

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for b in batches:
            for lo in range(0, b.num_rows, BLOCK_DOCS):
                hashes, _ = distinct_shingles(b.column(0).slice(lo, BLOCK_DOCS), width)
                total += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << FREQUENCY_BITS, np.uint64)
    out[counts["bucket"]] = counts["n"]
    return out


def _prefixes(docs: DataFrame, frequency: np.ndarray, width: int, percent: int) -> DataFrame:
    """``doc_id, n, variant, prefix_id, prefix, parity`` for each text; without words, ``n`` is 0 and the rest NULL."""
    # Rare first: the place of a bucket by frequency, then the hash itself.
    place = np.argsort(np.argsort(frequency, kind="stable")).astype(np.uint64) << np.uint64(64 - FREQUENCY_BITS)

    @frugal
    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = np.zeros(b.num_rows, np.int64)
            variant, group, first, parity = ([None] * b.num_rows for _ in range(4))
            for i, own in _rows(b.column(1), width):
                n[i] = len(own)
                order = place[own >> np.uint64(64 - FREQUENCY_BITS)] | (own & np.uint64((1 << 64 - FREQUENCY_BITS) - 1))
                k = len(own) - -(-percent * len(own) // 100) + 1
                head = np.sort(np.partition(order, k - 1)[:k] if k < len(own) else order)
                variant[i] = _variant(own)
                group[i] = int(mix(head ^ np.uint64(len(own))).sum().astype(np.int64))
                first[i] = head.astype(np.int64)
                parity[i] = np.frombuffer(_parity(own), np.int64)
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (first, parity)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n), pa.array(variant, pa.int64()), pa.array(group, pa.int64()), *lists],
                ["doc_id", "n", "variant", "prefix_id", "prefix", "parity"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n long, variant long, prefix_id long, prefix array<long>, parity array<long>"
    return docs.select("doc_id", "text").mapInArrow(prefix, schema)


def _bit(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - MAP_BITS) + 1


def _bit_map(rows: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of the column, in a map of fixed size; ``_marked`` reads it."""
    blocks = rows.groupBy(F.bitmap_bucket_number(_bit(column)).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_bit(column))).alias("bits")
    )
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for r in blocks.collect():  # blocks count from 1 and have 4096 bytes
        bits[(r.block - 1) * len(r.bits) :][: len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return bits


def _marked(bits: np.ndarray, column: pa.Array) -> pa.Array:
    at = column.to_numpy() - 1
    return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))


def _candidate_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``variant, shingles`` of the wanted documents (``doc_id, variant``).

    A bit map tells each task which texts may be wanted, so that no text is
    shuffled; the join that follows is exact.
    """
    bits = _bit_map(wanted, "doc_id")

    @frugal
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.filter(_marked(bits, b.column(2)))
            for lo in range(0, b.num_rows, BLOCK_DOCS):
                part = b.slice(lo, BLOCK_DOCS)
                found = [(i, _variant(own), own.view(np.int64)) for i, own in _rows(part.column(1), width)]
                at, variant, shingles = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at, pa.int64())), pa.array(variant, pa.int64()), pa.array(shingles, pa.list_(pa.int64()))],
                    ["doc_id", "variant", "shingles"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    found = docs.select("doc_id", "text", _bit("doc_id").alias("bit")).mapInArrow(sets, f"doc_id {kind}, variant long, shingles array<long>")
    return found.join(wanted, ["doc_id", "variant"]).select("variant", "shingles")


def _half(words: Column) -> Column:
    """A signature in half as many words: its two halves laid over each other."""
    size = F.size(words) / 2
    return F.transform(F.slice(words, F.lit(1), size.cast("int")), lambda w, i: w.bitwiseXOR(F.get(words, (i + size).cast("int"))))


def _may_be_similar(percent: int) -> Column:
    """False only if the signatures ``of_a`` and ``of_b`` of sets with ``n_a`` and ``n_b`` shingles differ too much for a link."""
    a, b = F.col("of_a"), F.col("of_b")
    same_size = F.zip_with(
        F.when(F.size(a) > F.size(b), _half(a)).otherwise(a),
        F.when(F.size(b) > F.size(a), _half(b)).otherwise(b),
        lambda x, y: F.bit_count(x.bitwiseXOR(y)),
    )
    different = F.aggregate(same_size, F.lit(0), lambda total, n: total + n)
    return (100 + percent) * different <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _with_both(pairs: DataFrame, of: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with each side's row of ``of`` (``variant`` and others, which get the side's name)."""
    for side in "ab":
        pairs = pairs.join(of.toDF(*[side if c == "variant" else f"{c}_{side}" for c in of.columns]), side)
    return pairs


def _links(docs: DataFrame, pairs: DataFrame, variants: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough; ``variants`` holds each one's signature and one document.

    The comparison itself reads row by row in the JVM, so no batch of whole
    sets is ever held.
    """
    signed = _with_both(pairs, variants.select("variant", "n", "parity")).withColumnsRenamed({"parity_a": "of_a", "parity_b": "of_b"})
    left = stored(signed.where(_may_be_similar(percent)).select("a", "b"), "pairs-left")
    if left.isEmpty():
        return left
    wanted = left.select(F.explode(F.array("a", "b")).alias("variant")).distinct().join(variants.select("variant", "doc_id"), "variant")
    sets = stored(_candidate_sets(docs, stored(wanted, "wanted"), width), "shingle-sets")
    same = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = (100 + percent) * same >= percent * (F.size("shingles_a") + F.size("shingles_b"))
    return _with_both(left, sets).where(similar).select("a", "b")


def _shared_shingles(prefixes: DataFrame) -> DataFrame:
    """``token, variant, n, at, size``: variants under each prefix shingle that several of them have.

    ``at`` is the shingle's place in the common order, ``size`` the number of
    variants under it.  A group's own number stands for a shingle that all of
    its variants share.
    """
    tokens = prefixes.select("prefix_id", "n", F.posexplode("prefix").alias("at", "token"))
    several = tokens.groupBy("token").agg((F.min("prefix_id") < F.max("prefix_id")).alias("several")).where("several")
    several = stored(several.select("token"), "shared-tokens")
    bits = _bit_map(several, "token")

    @frugal
    def drop_lone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.select([0, 1, 2, 3]).filter(_marked(bits, b.column(4)))

    tokens = tokens.select("prefix_id", "n", "at", "token", _bit("token").alias("bit"))
    tokens = tokens.mapInArrow(drop_lone, "prefix_id long, n long, at int, token long").distinct()
    kept = tokens.join(several, "token", "left_semi")
    variants = prefixes.where("n > 0").select("prefix_id", "variant").distinct()
    inside = prefixes.where("n > 0").select(F.col("prefix_id").alias("token"), "variant", "n", F.lit(0).alias("at"))
    entries = kept.join(variants, "prefix_id").select("token", "variant", "n", "at").union(inside).distinct()
    entries = stored(entries, "shared-shingles")
    sizes = entries.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(entries.join(sizes, "token"), "shared-shingles")


def similar_variants(docs: DataFrame, prefixes: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` for every variant that is linked with another one."""
    entries = _shared_shingles(prefixes)
    one = F.min_by(F.struct("doc_id", "n", "parity"), "doc_id").alias("one")
    variants = prefixes.where("n > 0").groupBy("variant").agg(one).select("variant", "one.*")
    variants = stored(variants.join(entries.select("variant").distinct(), "variant", "left_semi"), "variants")
    largest = entries.agg(F.max("size")).first()[0] or 0
    components = docs.sparkSession.createDataFrame([], "node long, component long")
    done, pivots = 0, FIRST_PIVOTS
    while done < largest:
        # The same variants are pivots under all shingles, as far as possible: a hash of the variant decides.
        turn = F.pmod(F.xxhash64("variant"), F.lit(1 << 30)) / (1 << 30) * F.col("size")
        named = components.withColumnRenamed("node", "variant")
        now = entries.join(named, "variant", "left").withColumns({"component": F.coalesce("component", "variant"), "turn": turn})
        open_ = now.groupBy("token").agg((F.min("component") < F.max("component")).alias("open")).where("open")
        now = stored(now.join(open_, "token", "left_semi"), "open-shingles")
        if now.isEmpty():
            break
        entries = now.drop("component", "turn")  # components only grow, so the others need no further look
        p, x = now.where((F.col("turn") >= done) & (F.col("turn") < pivots)).alias("p"), now.alias("x")
        low, high = F.least("p.n", "x.n"), F.greatest("p.n", "x.n")
        possible = F.least(F.col("p.n") - F.col("p.at"), F.col("x.n") - F.col("x.at"))  # shared shingles at most
        close = (100 * low >= percent * high) & ((100 + percent) * possible >= percent * (low + high))
        pairs = p.join(x, (F.col("p.token") == F.col("x.token")) & (F.col("p.component") != F.col("x.component")) & close)
        pairs = pairs.select(F.least("p.variant", "x.variant").alias("a"), F.greatest("p.variant", "x.variant").alias("b"))
        pairs = stored(pairs.distinct(), "pairs")
        if not pairs.isEmpty():
            links = components.union(_links(docs, pairs, variants, width, percent))
            components = stored(connected_components(links), "components")
        done, pivots = pivots, pivots * MORE_PIVOTS
    return components


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two texts are linked when their sets of ``width``-word shingles have at
    least ``percent`` % of their union in common; ``component_id`` is the
    smallest id reachable by links.  A text with fewer words has one shingle,
    all its words.  Empty and NULL texts have none and are linked with
    nothing.  Repeated rows are linked with each other.
    """
    prefixes = stored(_prefixes(docs, shingle_frequencies(docs, width), width, percent), "prefixes")
    components = stored(similar_variants(docs, prefixes, width, percent), "components")
    named = prefixes.select("doc_id", "n", "variant").join(components.withColumnRenamed("node", "variant"), "variant", "left")
    named = named.withColumn("component", F.coalesce("component", "variant"))
    smallest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "component", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group; of rows with equal ``doc_id`` and text, one stays.

    Rows are told apart by id and text, so different texts under one id, or
    without an id, are documents of their own.  Ids go before NULL.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    groups = stored(similar_groups(docs.select(row.alias("doc_id"), "text")), "groups")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return docs.join(first, row == F.col("_first"), "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: five-word shingles, 80 % in common."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
