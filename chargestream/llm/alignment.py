"""Align two tokenizers: which runs of one's tokens cover the same text as runs of the other's.

Where both tokenizers end a token at the same byte, the text is cut into
groups.  Groups are found by pointer jumping over the tokens of many texts at
once: every token points to the farthest-right token that overlaps it, and
doubling the pointers a few times takes each one to the last token of its
group.  The last tokens of a group are linked; how often two ids are linked in
the whole corpus tells which id of one vocabulary stands for one of the other.

Two tokens that end together cover the same bytes, so the shorter one is the
end of the longer.  There are therefore never more linked id pairs than bytes
in the two vocabularies, about half a million, however large the corpus is;
this table goes to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.bytebpe import PART, ByteBpe, blocks, parts, text_blocks
from chargestream.scratch import stored
from chargestream.sources import read_table

_ALIGNERS: dict[tuple[str, bytes], Aligner] = {}  # lives as long as the Python worker


def last_in_group(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For the tokens of A, then of B, with these byte ends: the number of the B token that ends their group.

    Both cover the same bytes, so the token that holds a token's last byte is
    the farthest-right one to overlap it; of two that end together, B's.
    """
    n = len(a_end)
    into_a = np.searchsorted(a_end, b_end)
    last = a_end[into_a] == b_end
    ahead = np.concatenate([n + np.searchsorted(b_end, a_end), np.where(last, n + np.arange(len(b_end)), into_a)])
    while True:
        further = ahead[ahead]
        if np.array_equal(further, ahead):
            return ahead - n
        ahead = further


class Aligned(NamedTuple):
    """One text: token counts, the groups as ``a1,a2|b1;a3|b2`` and the linked pairs as ``a * size of B + b``."""

    n_a: int
    n_b: int
    groups: str
    links: np.ndarray


NOTHING = Aligned(0, 0, "", np.zeros(0, np.int64))


class Aligner:
    """Tokenizer A from a byte-level BPE file, B from a sentencepiece model that puts a blank before the text."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        import sentencepiece

        self.a, self.b = ByteBpe.ready(byte_bpe), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_length, self.b_length = (np.array([len(t) for t in v]) for v in (self.a.token_bytes, self.b_bytes))
        self.ids = max(len(self.a_length), len(self.b_length))
        self.written = [f"{mark}{i}" for mark in ",;|" for i in range(self.ids)]

    @classmethod
    def ready(cls, byte_bpe: str, piece_model: bytes) -> Aligner:
        if (byte_bpe, piece_model) not in _ALIGNERS:
            _ALIGNERS[byte_bpe, piece_model] = cls(byte_bpe, piece_model)
        return _ALIGNERS[byte_bpe, piece_model]

    def align(self, texts: Sequence[str]) -> list[Aligned | None]:
        """Align each text, a blank before it included; None where the tokens don't spell the text."""
        a = [self.a.encode(" " + t) for t in texts]
        b = self.b.encode(list(texts), num_threads=1)
        good = [
            i
            for i, t in enumerate(texts)
            if b"".join(map(self.b_bytes.__getitem__, b[i])) == (whole := (" " + t).encode()) and self.a_length[a[i]].sum() == len(whole)
        ]
        out: list[Aligned | None] = [None] * len(texts)
        if not good:
            return out
        a_at, b_at = (np.cumsum([0, *[len(x[i]) for i in good]]) for x in (a, b))
        a_ids = np.concatenate([a[i] for i in good]).astype(np.int64)
        b_ids = np.concatenate([np.array(b[i], np.int64) for i in good])
        a_end, b_end = np.cumsum(self.a_length[a_ids]), np.cumsum(self.b_length[b_ids])
        last = last_in_group(a_end, b_end)
        in_a, in_b = last[: len(a_ids)], last[len(a_ids) :]
        ends = np.flatnonzero(in_b == np.arange(len(b_ids)))  # the B token that ends each group
        links = a_ids[np.searchsorted(a_end, b_end[ends])] * len(self.b_length) + b_ids[ends]
        # Written order: a group's A tokens, then its B tokens.
        marks = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_first, b_first = (np.concatenate([[True], g[1:] != g[:-1]]) for g in (in_a, in_b))
        b_before = np.concatenate([[0], ends + 1])[np.searchsorted(ends, in_a)]
        marks[np.arange(len(a_ids)) + b_before] = a_ids + a_first * self.ids
        marks[np.arange(len(b_ids)) + np.searchsorted(in_a, in_b, "right")] = b_ids + b_first * (2 * self.ids)
        link_at = np.searchsorted(ends, b_at)
        for k, i in enumerate(good):
            own = marks[a_at[k] + b_at[k] : a_at[k + 1] + b_at[k + 1]].tolist()
            groups = "".join(map(self.written.__getitem__, own))[1:]
            out[i] = Aligned(len(a[i]), len(b[i]), groups, links[link_at[k] : link_at[k + 1]])
        return out

    def align_all(self, texts: Sequence[str | None]) -> list[Aligned]:
        """Like ``align``, with long texts read in parts; NULL, empty and unspelt texts have no tokens."""
        units = [(i, p if k == 0 else p[1:]) for i, t in enumerate(texts) if t for k, p in enumerate(parts(t))]
        found: list[list[Aligned | None]] = [[] for _ in texts]
        for lo, hi in blocks([len(p) for _, p in units]):
            for (i, _), one in zip(units[lo:hi], self.align([p for _, p in units[lo:hi]]), strict=True):
                found[i].append(one)
        return [
            NOTHING if not own or None in own else own[0] if len(own) == 1 else Aligned(
                sum(x.n_a for x in own), sum(x.n_b for x in own), ";".join(x.groups for x in own), np.concatenate([x.links for x in own])
            )
            for own in found
        ]


def token_groups(docs: DataFrame, byte_bpe_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_a, n_b, n_groups, groups, links`` for every row of ``docs``.

    ``groups`` lists the groups of a text in order, ``a1,a2|b1;a3|b2,b3`` with
    ids of A and B; ``links`` holds each group's linked pair, ``a * size of B
    + b``, as little-endian unsigned 32-bit numbers.  Special tokens in a text
    are plain text.  NULL and empty texts, and those that a tokenizer
    normalises, have no tokens.  Repeated rows are aligned each on their own.
    """
    with open(byte_bpe_file, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()
    aligner = Aligner.ready(byte_bpe, piece_model)
    if len(aligner.a_length) * len(aligner.b_length) > 1 << 32:
        raise ValueError("the vocabularies are too large for 32-bit pairs")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.ready(byte_bpe, piece_model)
        for b in batches:
            for lo, texts in text_blocks(b.column(1), PART // 2):
                found = aligner.align_all(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0).slice(lo, len(texts)),
                        pa.array([x.n_a for x in found], pa.int64()),
                        pa.array([x.n_b for x in found], pa.int64()),
                        pa.array([len(x.links) for x in found], pa.int64()),
                        pa.array([x.groups for x in found], pa.string()),
                        pa.array([x.links.astype("<u4").tobytes() for x in found], pa.binary()),
                    ],
                    ["key", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    kind = dict(docs.dtypes)[key]
    schema = f"key {kind}, n_a long, n_b long, n_groups long, groups string, links binary"
    return docs.select(key, text).mapInArrow(align, schema).withColumnRenamed("key", key)


def _tally(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, n)
    return distinct, total


def _pairs(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of links, and where each row's begin."""
    rows = links.to_pylist()
    return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *[len(r) // 4 for r in rows]])


def pair_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of the corpus in order, and how many links hold each; at most one per vocabulary byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for b in batches:
            new, times = np.unique(_pairs(b.column(0))[0], return_counts=True)
            pairs, n = _tally(np.concatenate([pairs, new]), np.concatenate([n, times]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("pair")
    return counts["pair"].to_numpy(np.uint32), counts["n"].to_numpy(np.int64)


def with_link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up, over a text's links, how many links of the whole
    corpus hold the same pair; ``n_best`` counts the links whose pair is the
    most frequent one of its B id, ties included.  ``b_size`` is the size of
    B's vocabulary.  ``aligned`` is read twice and should be stored.
    """
    pairs, n = pair_counts(aligned)
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, n)
    best = n == highest[pairs % b_size]
    kept = [f for f in aligned.schema.fields if f.name != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own, bounds = _pairs(b.column(b.num_columns - 1))
            at = np.searchsorted(pairs, own)
            sums = [np.concatenate([[0], np.cumsum(v[at])])[bounds] for v in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], *[pa.array(np.diff(s), pa.int64()) for s in sums]], [*b.schema.names[:-1], "n_best", "count_sum"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.select(*[f"`{f.name}`" for f in kept], "links").mapInArrow(look_up, f"{schema}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in a byte-level and a sentencepiece vocabulary, with a digest of each one's groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_groups(read_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = stored(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest.alias("groups_sha256"), "links"),
        "token-groups",
    )
    b_size = _piece_count(files[1])
    return with_link_counts(aligned, b_size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _piece_count(piece_file: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
