"""Best-fit packing of whole documents by a grouping genetic algorithm.

Documents are packed into sequences of fixed length and cut only when they are
longer than one.  Pieces as long as a sequence need no packing.  The others are
dealt over islands of a few thousand pieces, each with nearly the same mix of
lengths, and every island evolves packings of its own pieces:

* a crossover takes over whole well-filled sequences of two parents, drops
  those that would use a piece twice, and places the displaced pieces where
  they fit best, longest first;
* islands send their best packings around.  Pieces of one length are
  interchangeable, so a packing from elsewhere is a valid parent: what the
  island has no pieces for counts as a duplicate.

Only lengths travel to the islands, a bounded number of packings to the driver.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.bytebpe import ByteBpe, text_blocks
from chargestream.scratch import stored
from chargestream.sources import read_table

END = 2
ISLAND = 2000  # pieces
POPULATION, GENERATIONS = 8, 60  # per island and epoch
ELITES = 4
MOST_TASKS = 10_000

Packing = list[tuple[int, ...]]  # the lengths in each sequence


def best_fit(packing: Packing, rest: Sequence[int], width: int) -> Packing:
    """Add the lengths ``rest`` in turn, each where the least room is left that is enough."""
    full, open_, mask = [], {}, 0  # sequences by their room; bit r of the mask: some have room r
    for own in packing:
        room = width - sum(own)
        if room:
            open_.setdefault(room, []).append(own)
            mask |= 1 << room
        else:
            full.append(own)
    for length in rest:
        fitting = mask >> length
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + length
            own = (*open_[room].pop(), length)
            if not open_[room]:
                mask ^= 1 << room
            room -= length
        else:
            own, room = (length,), width - length
        if room:
            open_.setdefault(room, []).append(own)
            mask |= 1 << room
        else:
            full.append(own)
    return full + [own for same in open_.values() for own in same]


def fitness(packing: Packing) -> float:
    """Mean square of the tokens per sequence: high when many are full and the rest is left to few."""
    return sum(sum(own) ** 2 for own in packing) / len(packing)


def crossover(first: Packing, second: Packing, stock: Sequence[int], width: int, rnd: random.Random) -> Packing:
    """A child with well-filled sequences of both parents; ``stock`` counts the pieces of each length."""
    left, child = list(stock), []
    slack = rnd.choice((0, 2, 8))
    chosen = [own for own in first if width - sum(own) <= 2 and rnd.random() < 0.5]
    chosen += [own for own in second if width - sum(own) <= slack and rnd.random() < 0.9]
    for own in chosen:
        for i, length in enumerate(own):
            left[length] -= 1
            if left[length] < 0:  # used already: the whole sequence goes
                for back in own[: i + 1]:
                    left[back] += 1
                break
        else:
            child.append(own)
    displaced = [length for length in range(width - 1, 0, -1) for _ in range(left[length])]
    return best_fit(child, displaced, width)


def evolve(lengths: Sequence[int], guests: Sequence[Packing], width: int, generations: int, rnd: random.Random) -> Packing:
    """The best packing found for the lengths, each below ``width``; ``guests`` join the first population."""
    stock = [0] * width
    for length in lengths:
        stock[length] += 1
    start = best_fit([], sorted(lengths, reverse=True), width)
    people = [start] + [crossover(g, g, stock, width, rnd) for g in guests]
    while len(people) < POPULATION:
        people.append(crossover(start, start, stock, width, rnd))
    values, least = [fitness(p) for p in people], -(-sum(lengths) // width)
    for _ in range(generations):
        if min(map(len, people)) == least:
            break
        first, second = rnd.sample(range(len(people)), 2)
        child = crossover(people[first], people[second], stock, width, rnd)
        worst = min(range(len(people)), key=values.__getitem__)
        if (value := fitness(child)) > values[worst]:
            people[worst], values[worst] = child, value
    return max(people, key=fitness)


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str, text: str, width: int) -> DataFrame:
    """Tokenise and store: ``row, key, piece, start, length, ids_crc32, deal, ids`` for each piece.

    ``row`` numbers the pieces; ``deal`` counts a task's pieces of one length,
    from a random number on, so that islands get the same mix of lengths.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = ByteBpe.ready(content), TaskContext.get().partitionId()
        row, deal = part << 40, np.random.default_rng(part).integers(0, 1 << 40, width + 1)
        for b in batches:
            for lo, texts in text_blocks(b.column(1)):
                out = []
                for i, t in enumerate(texts, lo):
                    ids = np.append(encoder.encode(t or "", special=True), np.uint32(END)).astype("<u4")
                    cuts = [0, *range(len(ids) % width or width, len(ids) + 1, width)]
                    for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        data = ids[start:end].tobytes()
                        out.append((row, i, piece, start, end - start, zlib.crc32(data), int(deal[end - start]), data))
                        row += 1
                        deal[end - start] += 1
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], pa.int64()),
                        b.column(0).take(pa.array(columns[1])),
                        *[pa.array(c, pa.int64()) for c in columns[2:7]],
                        pa.array(columns[7], pa.binary()),
                    ],
                    ["row", "key", "piece", "start", "length", "ids_crc32", "deal", "ids"],
                )

    kind = dict(docs.dtypes)[key]
    schema = f"row long, key {kind}, piece long, start long, length long, ids_crc32 long, deal long, ids binary"
    pieces = docs.select(key, text).mapInArrow(tokenise, schema)
    return stored(pieces.withColumn("piece", F.col("piece").cast("int")), "pieces-to-pack")


def _islands(pieces: DataFrame, guests: Sequence[Packing], width: int, generations: int, tasks: int, name: str) -> DataFrame:
    """One epoch on every island: ``row, length, island, sequence, offset``, stored."""

    def live(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        island = key[0].as_py()
        own = own.sort_by("row")
        lengths = own["length"].to_pylist()
        parents = list(guests)
        if "sequence" in own.column_names:  # the packing of the epoch before
            last = {}
            for length, sequence in zip(lengths, own["sequence"].to_pylist(), strict=True):
                last.setdefault(sequence, []).append(length)
            parents.append([tuple(x) for x in last.values()])
        packing = evolve(lengths, parents, width, generations, random.Random(island))
        waiting = {}
        for row, length in enumerate(lengths):
            waiting.setdefault(length, []).append(row)
        sequence, offset = np.zeros((2, len(lengths)), np.int64)
        for number, lying in enumerate(packing):
            at = 0
            for length in lying:
                row = waiting[length].pop()
                sequence[row], offset[row] = number, at
                at += length
        return pa.table(
            {"row": own["row"], "length": own["length"], "island": own["island"], "sequence": sequence, "offset": offset}
        )

    schema = "row long, length long, island long, sequence long, offset long"
    # A fixed number of tasks: the rows are few bytes, but the work on them is long.
    return stored(pieces.repartition(tasks, "island").groupBy("island").applyInArrow(live, schema), name)


def _elites(packed: DataFrame) -> list[Packing]:
    """The packings of the best islands, at most ``ELITES``."""
    filled = packed.groupBy("island", "sequence").agg(F.sum("length").alias("n"))
    value = filled.groupBy("island").agg(F.avg(F.col("n") * F.col("n")).alias("value"))
    best = value.orderBy(F.desc("value"), "island").limit(ELITES).select("island")
    found = {}
    for r in packed.join(F.broadcast(best), "island").select("island", "sequence", "length").collect():
        found.setdefault(r.island, {}).setdefault(r.sequence, []).append(r.length)
    return [[tuple(sorted(own)) for own in found[island].values()] for island in sorted(found)]


def pack_whole(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", width: int = 1024, epochs: int = 2
) -> DataFrame:
    """``key, piece, start, length, ids_crc32, ids, sequence_id, offset`` for every piece.

    A document's tokens end with id 2, so a NULL or empty text is one token
    long.  Documents longer than ``width`` are cut from their end, so only
    their first piece can be shorter.  ``ids`` are little-endian unsigned
    32-bit numbers.  Repeated rows are packed as often as they occur; without
    rows the result is empty.
    """
    pieces = token_pieces(docs, tokenizer_file, key, text, width)
    short = pieces.where(F.col("length") < width)
    islands = -(-short.count() // ISLAND) or 1
    tasks = min(-(-islands // 2), MOST_TASKS)
    packed = short.select("row", "length", F.pmod("deal", F.lit(islands)).alias("island"))
    guests: list[Packing] = []
    for epoch in range(epochs):
        packed = _islands(packed, guests, width, GENERATIONS, tasks, f"packing-epoch-{epoch}")
        if epoch < epochs - 1:
            guests = _elites(packed)
    places = packed.select("row", F.col("island") * (1 << 32) + F.col("sequence"), "offset").toDF("row", "sequence_id", "offset")
    return pieces.join(places, "row", "left").select(
        F.col("key").alias(key),
        *["piece", "start", "length", "ids_crc32", "ids"],
        F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"),  # whole sequences number themselves
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def document_bins(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as the islands find."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_whole(read_table(spark, tables_dir, "documents"), file).drop("ids")
