"""Near-equal vectors by spherical-cap filters.

Filter directions are sums of one codeword from each of four random codebooks
(Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor
searching"), so millions of them need only four small tables, and the ones
near a vector are listed without trying the others.  A vector goes to every
direction that is nearly as close as its closest one; two vectors with a high
cosine then share a direction almost surely.  Pairs are sought under shared
directions only, and each is verified in double precision.

Equal vectors are compared once, as one class.  Large groups are compared in
blocks, and what leaves a block is a count and a label for each vector, never
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.operators.graph import connected_components
from chargestream.scratch import stored
from chargestream.sources import read_table

BOOKS, WORDS = 4, 64
MARGIN = 0.08  # how much further than the closest direction a vector's directions may be
BLOCK = 1000


def codebooks(dims: int, seed: int = 11) -> np.ndarray:
    """``BOOKS x WORDS x dims``: unit codewords; each book has a random subspace of its own."""
    rng = np.random.default_rng(seed)
    wide = -(-dims // BOOKS) * BOOKS
    turn = np.linalg.qr(rng.normal(size=(wide, wide)))[0][:dims].reshape(dims, BOOKS, -1)
    words = rng.normal(size=(BOOKS, WORDS, wide // BOOKS))
    return np.einsum("dbk,bwk->bwd", turn, words / np.linalg.norm(words, axis=2, keepdims=True))


def near_directions(vectors: np.ndarray, books: np.ndarray, margin: float = MARGIN) -> Iterator[np.ndarray]:
    """For each unit vector, the numbers of all directions within ``margin`` of its closest one."""
    far = np.einsum("nd,bwd->nbw", vectors, books)
    far = far.max(axis=2, keepdims=True) - far
    for a, b, c, d in far:
        left, right = (a[:, None] + b).ravel(), (c[:, None] + d).ravel()
        i, j = np.flatnonzero(left <= margin), np.flatnonzero(right <= margin)
        u, v = np.nonzero(left[i][:, None] + right[j] <= margin)
        yield i[u] * WORDS**2 + j[v]


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _directions(classes: DataFrame) -> DataFrame:
    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: dict[int, np.ndarray] = {}
        for b in batches:
            for lo in range(0, b.num_rows, 500):
                part = b.slice(lo, 500)
                dims = part.column("dims").to_numpy()
                for n in np.unique(dims).tolist():
                    rows = part.filter(pa.array(dims == n))
                    found = list(near_directions(_unit(rows.column("vector")), books.setdefault(n, codebooks(n))))
                    at = np.repeat(np.arange(len(found)), [len(x) for x in found])
                    columns = [rows.column(c).take(pa.array(at)) for c in ("node", "label", "dims")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(found))], ["node", "label", "dims", "direction"])

    types = dict(classes.dtypes)
    schema = f"node {types['node']}, label {types['label']}, dims int, direction long"
    return classes.select("node", "label", "dims", "vector").mapInArrow(seek, schema)


def _compare(least: float):
    """Compare the vectors under one direction; a pair counts where its first shared direction is."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        x, copies = _unit(rows["vector"].chunk(0)), rows["copies"].to_numpy()
        linked = x @ x.T >= least
        np.fill_diagonal(linked, False)
        if key[3].as_py() != key[4].as_py():  # two blocks: only pairs between them
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        lists = rows["directions"].chunk(0)
        owner, seen = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        before = seen < key[2].as_py()
        names, place = np.unique(seen[before], return_inverse=True)
        has = np.zeros((len(x), len(names)), np.float32)
        has[owner[before], place] = 1
        n = (linked & (has @ has.T == 0)) @ copies
        label = np.arange(len(x))
        while True:  # the smallest row that each one reaches
            new = np.minimum(label, np.where(linked, label, len(x)).min(axis=1))
            new = new[new]
            if (new == label).all():
                break
            label = new
        return pa.table({"node": rows["node"], "links": pa.array(n, pa.int64()), "other": rows["node"].take(pa.array(label))})

    return compare


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    Vectors of the same label and length are linked when their cosine is at
    least ``least``.  A row without a label, or whose vector is NULL, empty,
    zero or holds NULL or a non-finite number, is linked with nothing.
    ``component_id`` is the smallest key reachable by links, and ``kept`` marks
    its row.  Repeated rows are linked with each other.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.col(label).isNotNull() & finite & F.exists(x, lambda v: v != 0)
    rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), x.alias("vector"), F.coalesce(valid, F.lit(False)).alias("valid"))
    rows = rows.withColumns({"h1": F.xxhash64("label", "vector"), "h2": F.hash("vector", "label")})
    same = rows.where("valid").groupBy("h1", "h2").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies"))
    same = stored(same, "equal-vectors")
    first = rows.where("valid").join(same, ["h1", "h2"]).where("key = node").dropDuplicates(["node"])
    classes = stored(first.select("node", "label", "vector", F.size("vector").alias("dims"), "copies"), "vector-classes")

    under = ["label", "dims", "direction"]
    entries = stored(_directions(classes), "directions")
    shared = entries.groupBy(*under).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    kept = stored(entries.join(shared, under), "shared-directions")
    lists = kept.groupBy("node").agg(F.collect_list("direction").alias("directions"))  # a vector has few directions
    blocks = F.ceil(F.col("members") / BLOCK)
    spread = kept.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    spread = spread.join(lists.join(classes.select("node", "vector", "copies"), "node"), "node")
    groups = spread.groupBy(*under, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    kind = dict(rows.dtypes)["key"]
    found = stored(groups.applyInArrow(_compare(least), f"node {kind}, links long, other {kind}"), "vector-links")

    components = connected_components(found.select("node", "other")).withColumnRenamed("node", "_node")
    links = found.groupBy(F.col("node").alias("_of")).agg(F.sum("links").alias("links"))
    known = same.join(components, F.col("node") == F.col("_node"), "left").join(links, F.col("node") == F.col("_of"), "left")
    known = known.select("h1", "h2", F.lit(True).alias("valid"), "node", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    out = rows.drop("vector").join(known, ["h1", "h2", "valid"], "left")
    component = F.coalesce("component", "node", "key")
    return out.select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("key") == component).alias("kept")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings with the same label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
