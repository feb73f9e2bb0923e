"""Mix sources to target weights over output shards, document by document.

1. Each source gets a target number of words by weight, at most ``repeats``
   times its own size; what a full source cannot take is shared out again.
2. A source's documents stand in a random but repeatable order, once per
   repeat.  The mix takes documents from the start of that row up to the
   target.  The one that stands across it is taken whole or not at all,
   whichever comes nearer, so no text is cut.
3. The row is divided into blocks.  A splitting tree deals each source's exact
   number of blocks to the output shards: every node draws its left half's
   share from a multivariate hypergeometric distribution.  So shards are equal
   in blocks, and each is a fair sample of the mix.
4. A permutation says which blocks a shard gets; inside a shard, rows are
   shuffled by a random key.

Sources are the named parts of a mix, so their list (names, sizes, targets) is
small; it alone is handled on the driver.  Documents never are.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.ranks import running_total
from chargestream.sources import read_table


WORD = r"[^\x20\x09-\x0D]+"
MOST_BLOCKS = 100_000_000  # the draw takes up to a billion


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, repeats: int) -> np.ndarray:
    """Split ``share`` times all words by weight; no source gets over ``repeats`` times its size."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out = np.zeros(len(sizes))
    free, rest = np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        out[free] = rest * weights[free] / weights[free].sum()
        over = free & (out > repeats * sizes)
        if not over.any():
            break
        out[over] = repeats * sizes[over]
        rest -= out[over].sum()
        free &= ~over
    return out


def split_blocks(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """``shards`` rows that sum to ``blocks``: each shard's number of blocks from each source."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([split_blocks(taken, left, rng), split_blocks(blocks - taken, shards - left, rng)])


def _step(blocks: int, rng: np.random.Generator) -> int:
    step = int(rng.integers(1, max(2, blocks)))
    while gcd(step, max(1, blocks)) != 1:
        step += 1
    return step


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    shards: int = 16,
    block_words: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with the columns ``size, source_size, target, takes`` (replaced where they exist).

    ``takes`` holds, for each repeat that the mix uses, the output ``shard`` and
    ``place``, the key that shuffles the shard.  Blocks have ``block_words``
    words, or more where there would be over ``MOST_BLOCKS`` of them.  Sources take the ``weights`` in turn, by code
    point, NULL last.  Texts that are NULL or have no words have size 0 and
    are never taken.  Repeated rows count as documents of their own, and
    without rows the result is empty.
    """
    rows = docs.drop("source_size", "target", "takes").withColumn(
        "size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    )
    by_source = sorted(
        rows.groupBy(F.col(source).alias("of")).agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.of is None, r.of or "")
    )
    rng = np.random.default_rng(seed)
    wanted = targets([r.n for r in by_source], [weights[i % len(weights)] for i in range(len(by_source))], share, repeats)
    words = np.rint(wanted).astype(np.int64)
    block_words = max(block_words, int(words.sum()) // MOST_BLOCKS + 1)
    blocks = -(-words // block_words)
    bounds = np.cumsum(split_blocks(blocks, shards, rng), axis=0)
    plan = docs.sparkSession.createDataFrame(
        [
            (r.of, r.n, float(t), int(w), int(b), _step(int(b), rng), [int(x) for x in bounds[:, i]])
            for i, (r, t, w, b) in enumerate(zip(by_source, wanted, words, blocks, strict=True))
        ],
        "_of string, source_size long, target double, _take long, _blocks long, _step long, _bounds array<long>",
    )
    # Different texts under one id have an order too, so reruns agree.
    rows = running_total(rows, source, F.struct(F.col(key), F.xxhash64(text)), F.col("size"), "_before")
    rows = rows.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_of")))  # one row per source

    def take(repeat: int) -> Column:
        at = F.col("_before") + repeat * F.col("source_size")
        taken = (F.col("size") > 0) & (2 * at + F.col("size") <= 2 * F.col("_take"))
        block = F.pmod(F.floor(at / block_words) * F.col("_step"), F.greatest("_blocks", F.lit(1)))
        step = F.struct(
            F.size(F.filter("_bounds", lambda end: end <= block)).alias("shard"),
            F.xxhash64(key, F.lit(repeat), F.lit(seed)).alias("place"),
        )
        return F.when(taken, step)

    takes = F.filter(F.array(*[take(i) for i in range(repeats)]), lambda t: t.isNotNull())
    return rows.withColumn("takes", takes).drop("_before", "_of", "_take", "_blocks", "_step", "_bounds")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time a document is taken.

    Rows lie by output shard, shuffled inside it.
    """
    own = {c: f"_{i}" for i, c in enumerate(docs.columns)}  # no column of ``docs`` can clash
    taken = mix(docs.toDF(*own.values()), own[key], own[text], own[source], **options).withColumn("take", F.explode("takes"))
    rows = taken.select(*own.values(), F.col("take.shard").alias("shard"), F.col("take.place").alias("place"))
    rows = rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
    return rows.select(*[F.col(new).alias(c) for c, new in own.items()])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and the output shard of each take."""
    plan = mix(read_table(spark, tables_dir, "documents"))
    taken = F.size("takes") * F.col("size")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("takes.shard").alias("shards"))
