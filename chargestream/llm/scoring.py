"""Score whole texts with a trigram model of the corpus itself.

The probability of word ``z`` after ``x y`` falls back level by level::

    q(z)      = (c(z) - D) / (N + 1)
    p(z|y)    = (c(yz) + M2 q(z)) / (c(y) + M2)
    p(z|x y)  = (c(xyz) + M3 p(z|y)) / (c(xy) + M3)

with counts ``c`` of ``N`` training tokens; unknown words share what the
discount ``D`` leaves.  Texts begin after two ends.

1. Tokens are dealt by word to shards of bounded size, packed in arrays.  Very
   frequent words are counted beforehand and dealt by word and context.
2. A shard counts its training tokens, builds its part of the trie, maps it
   from a temporary file, and looks up the counts for all its tokens.
3. The counts go back to their texts.  There the counts of a token's context are
   those found for the token before it, so the three levels can be combined.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.trie import CONTEXT, Trie, build, count_table
from chargestream.llm.words import mix, word_hashes
from chargestream.scratch import stored
from chargestream.sources import read_table

END = np.uint64(0x1D8E4E27C47D124F)
PAIR_PRIOR, TRIPLE_PRIOR, DISCOUNT = 300.0, 3.0, 0.8
SHARD_TOKENS = 1_000_000
BLOCK_BYTES = 12 << 20  # of text whose tokens are dealt together
SUM_TOKENS = 1 << 19  # tokens of a block whose terms are computed at once


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, each with an end; the token before each; each text's number of tokens."""
    words, bounds = word_hashes(column)
    n = np.diff(bounds) + 1
    tokens = np.insert(words, bounds[1:], END)
    before = np.concatenate(([END], tokens[:-1]))[: len(tokens)]
    return tokens, before, n


def _packed(x: np.ndarray) -> bytes:
    """Compressed: all first bytes, then all second bytes and so on."""
    return zstandard.ZstdCompressor(level=1).compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES``; a longer text ends its batch."""
    held, size = [], 0
    for b in batches:
        for lo in range(0, b.num_rows, 50):
            held.append(b.slice(lo, 50))
            size += held[-1].nbytes
            if size >= BLOCK_BYTES:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _count(docs: DataFrame, chosen: np.ndarray | None, shards: int) -> dict[int, int]:
    """Training counts of the ``chosen`` words, or else rough ones of all words that could fill a quarter of a shard.

    Key 0 has the total.  Rough counts leave out blocks in which a word is rare,
    at most half of that quarter, so no such word is missed.
    """
    share = 1 / (8 * shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            tokens = _tokens(b.column(0))[0]
            total = len(tokens)
            word, n = np.unique(tokens if chosen is None else tokens[np.isin(tokens, chosen)], return_counts=True)
            if chosen is None:
                word, n = word[n > share * total], n[n > share * total]
            rows = [np.append(word, np.uint64(0)).view(np.int64), np.append(n, total)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = found.orderBy(F.desc("n")).limit(8 * shards + 1)  # no more words can have that share
    return {r.word & (1 << 64) - 1: r.n for r in most.collect()}


PACKED = "shard int, block long, words binary, times binary, trained binary, near binary, far binary, order binary, ids binary"


def _deal(shards: int, hot: np.ndarray):
    """Arrow batches of ``text, held_out`` to one row for each block of texts and shard, and one with the block's ids.

    A block's tokens are sorted by shard and word.  The rank of each token's
    shard and word among the block's, in the order of the texts, is kept with
    the ids; it is enough to find that sorted order again.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in _blocks(batches):
            part = part.take(pa.array(np.argsort(part.column("held_out").to_numpy(zero_copy_only=False), kind="stable")))  # so each word's learned tokens come first
            tokens, before, n = _tokens(part.column("text"))
            learned = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool), n)
            far = np.where(before == END, END, np.concatenate(([END], before[:-1])))
            far = (far >> np.uint64(32)).astype(np.uint32)
            near = (mix(before ^ tokens) >> np.uint64(32)).astype(np.uint32)  # the context relative to its word
            shard = tokens % np.uint64(shards)
            spread = np.isin(tokens, hot)
            shard[spread] = near[spread] % np.uint64(shards)
            order = np.lexsort((tokens, shard))
            tokens, near, far, shard, learned = tokens[order], near[order], far[order], shard[order], learned[order]
            new = np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (shard[1:] != shard[:-1])))
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(order))).astype(np.uint32)
            trained = np.add.reduceat(learned, first, dtype=np.uint32)
            rows = []
            cuts = np.searchsorted(shard[first], np.arange(shards + 1, dtype=np.uint64))
            starts = np.append(first, len(order))[cuts]
            for s, (a, z) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                if z > a:
                    own = slice(starts[s], starts[s + 1])
                    rows.append((s, block, _packed(np.diff(tokens[first[a:z]], prepend=np.uint64(0))), _packed(times[a:z]), _packed(trained[a:z]), near[own].tobytes(), far[own].tobytes(), None, None))
            names = part.select(["doc_id", "held_out"]).append_column("n_tokens", pa.array(n.astype(np.int64)))
            ids = pa.ipc.new_stream(sink := pa.BufferOutputStream(), names.schema)
            ids.write_batch(names)
            ids.close()
            rows.append((block // 7 % shards, block, None, None, None, None, None, _packed(rank), sink.getvalue().to_pybytes()))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 7]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in PACKED.split(", ")])
            block += 1

    return deal


FOUND = "block long, shard int, vocabulary long, counts binary, pairs binary, triples binary, order binary, ids binary"


def _look_up(hot: dict[int, int]):
    """Build a shard's trie from its training tokens and find the counts for all its tokens."""
    frequent = np.array(sorted(hot), np.uint64)
    counts_of = np.array([hot[int(w)] for w in frequent], np.int64)

    def look_up(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        texts = [r for r in rows if r["ids"] is None]
        out = [(r["block"], -1, 0, None, None, None, r["order"], r["ids"]) for r in rows if r["ids"] is not None]
        if texts:
            heads = [np.cumsum(_unpacked(r["words"], np.uint64)) for r in texts]  # sorted, sent as differences
            times = [_unpacked(r["times"], np.uint32) for r in texts]
            every = np.concatenate(times)
            learned = np.concatenate([_unpacked(r["trained"], np.uint32) for r in texts])
            trained = np.repeat(np.stack((np.ones_like(every), np.zeros_like(every)), 1).ravel() > 0, np.stack((learned, every - learned), 1).ravel())
            near, far = (np.concatenate([np.frombuffer(r[name], np.uint32) for r in texts]) for name in ("near", "far"))

            words, head = np.unique(np.concatenate(heads), return_inverse=True)
            word = np.repeat(head, every)
            n = np.bincount(word[trained], minlength=len(words))
            shared = np.isin(words, frequent)  # their tokens lie in many shards
            n[shared] = counts_of[np.searchsorted(frequent, words[shared])]
            below, keys, kept = [], [], n > 0
            place = word
            for context in (near, far):
                key, place = np.unique(place.astype(np.uint64) << CONTEXT | context, return_inverse=True)
                seen, parent = np.bincount(place[trained], minlength=len(key)), (key >> CONTEXT).astype(np.int64)
                rank, kept = np.cumsum(kept) - 1, seen > 0
                below.append((rank[parent[kept]].astype(np.uint64) << CONTEXT | key[kept] & np.uint64((1 << 32) - 1), seen[kept]))
                keys.append((parent, key & np.uint64((1 << 32) - 1), place))
            with tempfile.TemporaryFile() as file:
                file.write(build(words[n > 0], n[n > 0], below))
                file.flush()
                trie = Trie(np.memmap(file, np.uint8, "r"))
                nodes = trie.find(words)
                count = np.where(nodes >= 0, trie.counts[nodes] if len(trie.counts) else 0, 0).astype(np.float32)
                codes = []
                for level, (parent, context, place) in enumerate(keys):
                    nodes, code = trie.below(level, nodes[parent], context)
                    codes.append(code[place])
            at, top, vocabulary = 0, 0, int(((n > 0) & ~shared).sum())
            for r, own in zip(texts, times, strict=True):
                part = slice(at, at + int(own.sum()))
                counts = count[head[top : top + len(own)]]
                out.append((r["block"], r["shard"], vocabulary, _packed(counts), *[_packed(c[part]) for c in codes], None, None))
                at, top, vocabulary = part.stop, top + len(own), 0
        columns = list(zip(*out, strict=True))
        kinds = [pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 5]
        return pa.table({x.split()[0]: pa.array(c, k) for x, c, k in zip(FOUND.split(", "), columns, kinds, strict=True)})

    return look_up


def _score_block(total: int):
    """Put the counts back in the order of the texts and add up each text's terms."""

    def score(rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: r["shard"])
        head, rest = rows[0], rows[1:]
        names = pa.ipc.open_stream(head["ids"]).read_all()
        lengths = names["n_tokens"].to_numpy()
        ends = np.cumsum(lengths)
        rank = _unpacked(head["order"], np.uint32)
        count = np.concatenate([_unpacked(r["counts"], np.float32) for r in rest])[rank]
        order = np.argsort(rank, kind="stable")
        pairs, triples = np.empty(len(rank), np.uint16), np.empty(len(rank), np.uint16)
        pairs[order] = np.concatenate([_unpacked(r["pairs"], np.uint16) for r in rest])
        triples[order] = np.concatenate([_unpacked(r["triples"], np.uint16) for r in rest])
        seen, sums = count_table(), np.zeros((3, len(lengths)))
        for lo in range(0, len(count), SUM_TOKENS):
            at = np.arange(lo, min(lo + SUM_TOKENS, len(count)))
            text = np.searchsorted(ends, at, "right")
            first = at == (ends - lengths)[text]
            before = np.where(first, ends[text] - 1, at - 1)  # a text's own end also stands before it
            own, context = count[at].astype(float), count[before].astype(float)
            word = np.where(own > 0, (own - DISCOUNT) / (total + 1), 1)  # of unknown words: known when all shards are
            pair = (seen[pairs[at]] + PAIR_PRIOR * word) / (context + PAIR_PRIOR)
            both = np.where(first, context, seen[pairs[before]])
            triple = (seen[triples[at]] + TRIPLE_PRIOR * pair) / (both + TRIPLE_PRIOR)
            for k, x in enumerate((np.log10(triple), np.log10(own + 1), own > 0)):
                sums[k] += np.bincount(text, x, len(lengths))
        columns = {"n_known": np.rint(sums[2]).astype(np.int64), "term": sums[0], "base": sums[1]}
        for name, values in columns.items():
            names = names.append_column(name, pa.array(values))
        return names.append_column("vocabulary", pa.array([sum(r["vocabulary"] for r in rows)] + [0] * (len(names) - 1), pa.int64()))

    return score


def score_corpus(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row (``doc_id, text``).

    Rows where ``held_out`` is true are scored but not learned from.  A NULL or
    empty text is one token, its end.  Scores are base-10 logarithms;
    ``base_score`` is that of single words with one added to each count.
    Repeated rows are learned from and scored each time; an empty table gives
    no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    seen = docs.where(~F.col("held_out"))
    every = docs.count() + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6  # about the number of tokens
    shards = 1 + every // SHARD_TOKENS
    rough = _count(seen, None, shards)
    total = rough.pop(0, 0)
    frequent = np.array([w for w, n in rough.items() if 8 * shards * n > total], np.uint64)
    hot = _count(seen, frequent, shards) if len(frequent) else {}
    hot.pop(0, None)
    packed = docs.mapInArrow(_deal(shards, frequent), PACKED)
    found = packed.groupBy("shard").applyInArrow(_look_up(hot), FOUND)
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, term double, base double, vocabulary long"
    scored = stored(found.groupBy("block").applyInArrow(_score_block(total), schema), "scores")
    v = (scored.agg(F.sum("vocabulary")).first()[0] or 0) + len(hot)
    unknown = float(np.log10((DISCOUNT * v + 1) / (total + 1)))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + v + 1))).alias("base_score"),
        (F.col("term") + (F.col("n_tokens") - F.col("n_known")) * unknown).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out of the model."""
    return score_corpus(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
