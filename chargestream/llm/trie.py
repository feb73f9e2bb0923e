"""A compact three-level n-gram trie in one block of bytes.

Words are the first level; under each stand the words seen before it, and under
each such pair the words seen before that.  A level's keys are sorted within
their parent and written relative to it, so that the whole level is one rising
sequence.  Those sequences and the pointers to each parent's children are kept
in Elias-Fano code: the low bits packed, the high bits in unary.  Counts of
pairs and triples are quantised on a logarithmic scale.  The block is read in
place, so it can be mapped from a file.
"""

from __future__ import annotations

import numpy as np

STEP = 0.0002  # of the logarithm of a count; code 0 stands for a count of zero
CONTEXT = np.uint64(32)  # bits of a key relative to its parent


def quantise(counts: np.ndarray) -> np.ndarray:
    """Codes of counts of 1 and more."""
    return np.minimum(np.rint(np.log10(counts) / STEP) + 1, 65535).astype(np.uint16)


def count_table() -> np.ndarray:
    """The count that each code stands for: exact below 2,000, then within 0.03 %."""
    counts = 10 ** ((np.arange(1 << 16) - 1) * STEP)
    counts[0] = 0
    return np.where(counts < 2000, np.rint(counts), counts)


def encode_sorted(values: np.ndarray) -> list[np.ndarray]:
    """Elias-Fano code of sorted unsigned 64-bit numbers: header, low bits, high bits."""
    n = len(values)
    low = max(0, int(values[-1]).bit_length() - n.bit_length()) if n else 0
    at = np.arange(n, dtype=np.int64) * low
    word, shift = at >> 6, (at & 63).astype(np.uint64)
    part = values & np.uint64((1 << low) - 1)
    packed = np.zeros((n * low >> 6) + 2, np.uint64)  # reads may pass the end
    if low:
        for w, bits in ((word, part << shift), (word + 1, part >> np.uint64(1) >> (np.uint64(63) - shift))):
            first = np.flatnonzero(np.concatenate(([True], w[1:] != w[:-1])))
            packed[w[first]] |= np.bitwise_or.reduceat(bits, first)
    high = np.zeros(n + (int(values[-1]) >> low if n else 0) + 1, np.uint8)
    high[(values >> np.uint64(low)).astype(np.int64) + np.arange(n)] = 1
    return [np.array([n, low], np.int64), packed, np.packbits(high, bitorder="little")]


class Sorted:
    """Reads numbers by position from ``encode_sorted``'s parts."""

    def __init__(self, header: np.ndarray, low: np.ndarray, high: np.ndarray):
        (self.n, self.bits), self.low = header.tolist(), low
        self.ones = np.flatnonzero(np.unpackbits(high, bitorder="little")).astype(np.uint32)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = self.ones[at].astype(np.uint64) - at.astype(np.uint64)
        if not self.bits:
            return high
        bit = at * self.bits
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        value = self.low[word] >> shift | self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return value & np.uint64((1 << self.bits) - 1) | high << np.uint64(self.bits)


def search(numbers: Sorted, keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Position of each key in its own sorted range, or -1."""
    low, end = low.copy(), high
    high = high.copy()
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) >> 1
        less = numbers[middle] < keys[live]
        low[live[less]], high[live[~less]] = middle[less] + 1, middle[~less]
        live = live[low[live] < high[live]]
    inside = np.flatnonzero(low < end)
    found = np.full(len(keys), -1)
    hit = inside[numbers[low[inside]] == keys[inside]]
    found[hit] = low[hit]
    return found


def build(words: np.ndarray, counts: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """``words`` (sorted) with ``counts``, then for each lower level its sorted keys and their counts.

    A key is the position of its parent in the level above, shifted left by
    ``CONTEXT`` bits, with the context's number in the low bits.
    """
    parts, parents = [*encode_sorted(words), counts.astype(np.int64)], len(words)
    for keys, seen in levels:
        pointers = np.searchsorted(keys >> CONTEXT, np.arange(parents + 1, dtype=np.uint64))
        parts += [*encode_sorted(pointers.astype(np.uint64)), *encode_sorted(keys), quantise(seen)]
        parents = len(keys)
    sizes = np.array([len(parts), *[p.nbytes for p in parts]], np.int64)
    return b"".join([sizes.tobytes(), *[p.tobytes() + bytes(-p.nbytes % 8) for p in parts]])


class Trie:
    """Looks up words, and what stood before them, in a block from ``build``."""

    def __init__(self, block: np.ndarray):
        n = int(block[:8].view(np.int64)[0])
        at, parts = 8 * n + 8, []
        kinds = "i8 u8 u1 i8 " + "i8 u8 u1 i8 u8 u1 u2 " * (n // 7)
        for size, kind in zip(block[8:at].view(np.int64).tolist(), kinds.split(), strict=True):
            parts.append(block[at : at + size].view(kind))
            at += size + -size % 8
        self.words, self.counts = Sorted(*parts[:3]), parts[3]
        self.levels = [(Sorted(*parts[k : k + 3]), Sorted(*parts[k + 3 : k + 6]), parts[k + 6]) for k in range(4, n, 7)]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Node of each word, or -1."""
        return search(self.words, words, np.zeros(len(words), np.int64), np.full(len(words), self.words.n))

    def below(self, level: int, parents: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node of each context under its own parent, or -1, and the code of its count, or 0."""
        pointers, keys, codes = self.levels[level]
        nodes, code = np.full(len(parents), -1), np.zeros(len(parents), np.uint16)
        known = np.flatnonzero(parents >= 0)
        parent = parents[known]
        key = parent.astype(np.uint64) << CONTEXT | contexts[known]
        nodes[known] = search(keys, key, pointers[parent].astype(np.int64), pointers[parent + 1].astype(np.int64))
        code[nodes >= 0] = codes[nodes[nodes >= 0]]
        return nodes, code
