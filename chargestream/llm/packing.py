"""Pack tokenised documents into fixed-length training sequences.

Shortest-pack-first histogram packing (Krell et al., "Efficient Sequence
Packing without Cross-contamination") works on the histogram of lengths, not
on documents, so its cost does not grow with their number:

1. Texts are tokenised once and stored as pieces of at most ``width`` tokens.
2. From the longest length down, each length class goes onto the packs with
   the most room.  As many packs are open as the tokens fill exactly; a piece
   that fits nowhere whole is cut at the end of its pack, and its rest returns
   to the histogram.  So at most one sequence's worth of tokens ends up in
   shorter sequences, whose lengths are powers of two, and none is padding.
3. Each piece learns its rank within its length class, and the pattern that
   covers the rank tells its sequence and offset.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargestream.llm.bytebpe import WordBpe
from chargestream.llm.words import BLANK, LOWER, slices, text_bytes
from chargestream.llm.workers import frugal, give_back, small_batches
from chargestream.scratch import stored
from chargestream.sources import read_table

END = 1
SLICE_BYTES = 1 << 20
BLOCK_PIECES = 1000

LETTER, DIGIT, MARK = (np.zeros(256, bool) for _ in range(3))  # ASCII only
LETTER[[*range(65, 91), *range(97, 123)]] = True
DIGIT[48:58] = True
MARK[33:127] = ~(LETTER | DIGIT)[33:127]
LATIN, COMBINING = 0xC3, 0xCC  # first UTF-8 bytes of U+00C0 to U+00FF, and of all marks that join such letters or ASCII
TIMES, DIVIDED = 0x97, 0xB7  # second bytes of the two signs among them


class Encoder:
    """Token ids of whole texts, found once for each distinct word of a slice.

    The tokenizer must drop white space, lower-case letters, and part letters,
    single digits and marks from each other, so a word here is a run of one of
    them.  Words of letters that the normaliser leaves alone are encoded many
    at once, all others by the tokenizer itself.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_str(vocabulary), WordBpe(vocabulary)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        normal = self.tokenizer.normalizer
        same = [c for c in map(chr, [*range(128), *range(0xC0, 0x100)]) if c.isalpha() and normal and normal.normalize_str(c) == c]
        self.plain = np.zeros(256, bool)  # bytes of those letters, and of no other character
        self.plain[list("".join(same).encode())] = True

    def _words(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Where words begin, and the words.  ``first`` marks where texts begin."""
        inside, lower = ~BLANK[data], LOWER[data]
        letter, digit, mark = LETTER[data], DIGIT[data], MARK[data]
        second = np.flatnonzero(data == LATIN) + 1
        second = second[(data[second] != TIMES) & (data[second] != DIVIDED)]
        letter[second - 1] = letter[second] = True
        lower[second[data[second] < 0x9F]] += 32
        # A letter followed by a combining mark may become another one, and added tokens are told by their case.
        whole, text = [np.flatnonzero(data == COMBINING)], lower.tobytes()
        for token in self.added:
            at = text.find(token)
            while at >= 0:
                whole.append([at])
                at = text.find(token, at + 1)
        whole = np.concatenate(whole).astype(np.int64)
        if len(whole):
            run = np.cumsum(~inside)
            kept = np.isin(run, run[whole])
            lower[kept] = data[kept]
            for kind in (letter, digit, mark):
                kind[kept] = False
        begin = first.copy()
        begin[:1] = True
        begin[1:] |= ~inside[:-1] | digit[1:] | digit[:-1] | (letter[:-1] & mark[1:])
        begin[1:] |= mark[:-1] & (data[:-1] != ord("'")) & letter[1:]  # an apostrophe may begin a token with letters
        begin = np.flatnonzero(begin & inside)
        ends = np.append(np.cumsum(inside, dtype=np.int32)[begin] - 1, np.count_nonzero(inside)).astype(np.int32)
        return begin, pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(lower[inside])])

    def _codes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``ids, starts, sizes``: the ids of distinct words, and where each word's lie."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]]
        plain = np.logical_and.reduceat(self.plain[data], offsets[:-1])
        some = pa.ListArray.from_arrays(pa.array([0, np.count_nonzero(plain)], pa.int32()), words.filter(pa.array(plain)).cast(pa.string()))
        ids, ends = self.letters.encode(pc.binary_join(some, " ")[0].as_py() + " " if plain.any() else "")
        sizes, found = np.zeros(len(words), np.int64), [ids.astype(self.dtype)]
        sizes[plain] = np.diff(ends, prepend=0)
        others = words.filter(pa.array(~plain)).cast(pa.string())
        lengths = []
        for lo in range(0, len(others), 2000):
            own = [c.ids for c in self.tokenizer.encode_batch_fast(others.slice(lo, 2000).to_pylist(), add_special_tokens=False)]
            lengths += map(len, own)
            found.append(np.fromiter(chain.from_iterable(own), self.dtype))
        sizes[~plain] = lengths
        order = np.argsort(~plain, kind="stable")
        starts = np.zeros(len(words), np.int64)
        starts[order[1:]] = np.cumsum(sizes[order])[:-1]
        return np.concatenate(found), starts, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds``: row i's are ``ids[bounds[i]:bounds[i + 1]]``, the last one END.  NULL counts as empty."""
        data, offsets = text_bytes(column)
        found, bounds, n = [np.zeros(0, self.dtype)], np.zeros(len(offsets), np.int64), 0
        for lo, hi in slices(data, offsets, SLICE_BYTES):
            cuts = slice(*np.searchsorted(offsets, (lo, hi), "right"))  # texts that end in this slice, or begin at its end
            first = np.zeros(hi - lo + 1, bool)
            first[offsets[cuts] - lo] = True
            begin, words = self._words(data[lo:hi], first[:-1])
            if len(begin):
                words = words.dictionary_encode()
                ids, starts, sizes = self._codes(words.dictionary)
                of = words.indices.to_numpy()
                ends = np.append(0, np.cumsum(sizes[of]))
                found.append(ids[np.repeat(starts[of] - ends[:-1], sizes[of]) + np.arange(ends[-1])])
                bounds[cuts] = n + ends[np.searchsorted(begin, offsets[cuts] - lo)]
                n += int(ends[-1])
            else:
                bounds[cuts] = n
        return np.insert(np.concatenate(found), bounds[1:], END), bounds + np.arange(len(bounds))


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str, text: str, width: int) -> DataFrame:
    """Tokenise and store: one row per piece with its ids, ``part`` and ``nth``.

    ``nth`` numbers a task's pieces of equal length.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    @frugal
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        encoder = Encoder(vocabulary)  # freed with the task
        give_back()  # what building it took
        part, seen = TaskContext.get().partitionId(), np.zeros(width + 1, np.int64)
        for b in (b.slice(lo, 2000) for b in batches for lo in range(0, b.num_rows, 2000)):
            ids, bounds = encoder.encode(b.column(1))
            total = np.diff(bounds)
            pieces = -(-total // width)
            at = np.repeat(np.arange(b.num_rows), pieces)
            start = (np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
            length = np.minimum(width, total[at] - start)
            nth = np.zeros(len(at), np.int64)
            for i, size in enumerate(length.tolist()):
                nth[i] = seen[size]
                seen[size] += 1
            ends = np.append(0, np.cumsum(length)) * ids.itemsize
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(pa.array(at)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(total[at]),
                    pa.array(np.full(len(at), part, np.int32)),
                    pa.array(nth),
                    pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary()),
                ],
                ["key", "start", "length", "doc_tokens", "part", "nth", "ids"],
            )

    schema = f"key {dict(docs.dtypes)[key]}, start long, length long, doc_tokens long, part int, nth long, ids binary"
    with small_batches(docs.sparkSession):
        return stored(docs.select(key, text).mapInArrow(tokenise, schema), "token-pieces")


def pack_histogram(counts: dict[int, int], width: int) -> np.ndarray:
    """Patterns for ``counts`` pieces of each length, at most ``width``, a power of two.

    One row per run of pieces: length class, start in the piece, first rank,
    number of tokens taken, first sequence, offset there.  The run's k-th
    piece goes to the k-th sequence from the first on.
    """
    total = sum(length * n for length, n in counts.items())
    packs = [(-width, 0, total // width, width)] if total >= width else []  # room (negative), first sequence, number, size
    sequence = total // width
    for bit in range(width.bit_length() - 2, -1, -1):
        if total % width >> bit & 1:
            packs.append((-(1 << bit), sequence, 1, 1 << bit))
            sequence += 1
    heapq.heapify(packs)
    waiting = [(-length, 0, length, 0, n) for length, n in counts.items() if n]  # length left (negative), start, class, rank, number
    heapq.heapify(waiting)
    out = []
    while waiting:
        left, start, cls, rank, n = heapq.heappop(waiting)
        room, first, m, size = heapq.heappop(packs)
        k, take = min(n, m), min(-left, -room)
        out.append((cls, start, rank, take, first, size + room))
        if take < -room:
            heapq.heappush(packs, (room + take, first, k, size))
        if m > k:
            heapq.heappush(packs, (room, first + k, m - k, size))
        if take < -left:
            heapq.heappush(waiting, (left + take, start + take, cls, rank, k))
        if n > k:
            heapq.heappush(waiting, (left, start, cls, rank + k, n - k))
    return np.array(sorted(out), np.int64).reshape(-1, 6)


def place(patterns: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``pieces, runs``, round by round: the pattern rows that cover each piece from its start to its end."""
    groups, of = np.unique(patterns[:, :2], axis=0, return_inverse=True)
    reach = int(max(patterns[:, 2].max(), ranks.max(initial=0))) + 1
    keys = of.reshape(-1) * reach + patterns[:, 2]
    code = groups[:, 0] * (1 << 32) + groups[:, 1]
    live, start = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    while len(live):
        group = np.searchsorted(code, lengths[live] * (1 << 32) + start[live])
        run = np.searchsorted(keys, group * reach + ranks[live], "right") - 1
        yield live, run
        start[live] += patterns[run, 3]
        live = live[start[live] < lengths[live]]


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", width: int = 2048) -> DataFrame:
    """``key, start, length, doc_tokens, sequence_id, offset, ids`` of every piece.

    ``start`` counts the document's tokens before the piece, ``ids`` holds its
    tokens as little-endian unsigned 32-bit numbers.  A document's tokens end
    with id 1, so a NULL or empty text is one token long.  Repeated rows are
    packed as often as they occur.  ``width`` must be a power of two.
    """
    if width < 1 or width & (width - 1):
        raise ValueError("width must be a power of two")
    pieces = token_pieces(docs, tokenizer_file, key, text, width)
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most ``width`` rows
    patterns = pack_histogram({r.length: r.n for r in histogram}, width)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).select(
        "key", "start", "length", "doc_tokens", (F.col("base") + F.col("nth")).alias("rank"), "ids"
    )

    @frugal
    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(lo, BLOCK_PIECES) for b in batches for lo in range(0, b.num_rows, BLOCK_PIECES)):
            lengths, ranks = (b.column(i).to_numpy() for i in (2, 4))
            ids = b.column(5).to_pylist()
            for rows, run in place(patterns, lengths, ranks):
                _, start, rank, size, first, offset = patterns[run].T
                wide = [
                    np.frombuffer(ids[i], f"<u{len(ids[i]) // n}")[s : s + k].astype("<u4").tobytes()
                    for i, n, s, k in zip(rows.tolist(), lengths[rows].tolist(), start.tolist(), size.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0).take(pa.array(rows)),
                        pa.array(b.column(1).to_numpy()[rows] + start),
                        pa.array(size),
                        b.column(3).take(pa.array(rows)),
                        pa.array(first + ranks[rows] - rank),
                        pa.array(offset),
                        pa.array(wide, pa.binary()),
                    ],
                    ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    kind = dict(docs.dtypes)[key]
    schema = f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return ranked.mapInArrow(lay, schema).withColumnRenamed("key", key)


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read_table(spark, tables_dir, "documents"), file)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
