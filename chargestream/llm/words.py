"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than the six ASCII blanks (``\\t \\n \\v \\f \\r``
and space), with A-Z lower-cased.  Texts are read in slices that end between
words, so memory stays bounded however long a text is, and no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LETTER = LOWER.astype(np.uint64) + np.uint64(1)
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers(int(_BASE), n), _powers(pow(int(_BASE), -1, 1 << 64), n)
        return self.up, self.down


_POWERS = _Powers()


def slices(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end at a blank or at the end of a text."""
    start, end = 0, len(data)
    while start < end:
        stop = min(end, start + size)
        if stop < end:
            text_end = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            blanks = np.flatnonzero(BLANK[data[max(start, text_end) : stop]])
            if len(blanks):
                stop = max(start, text_end) + int(blanks[-1]) + 1
            elif text_end > start:
                stop = text_end
            else:  # one word longer than a slice: go on to its end
                text_stop = int(offsets[np.searchsorted(offsets, start, "right")])
                while stop < text_stop and not BLANK[data[stop]]:
                    stop += 1
        yield start, stop
        start = stop


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, bounds``: row i's words are ``hashes[bounds[i]:bounds[i + 1]]``."""
    data, offsets = text_bytes(column)
    found, starts_at = [], []
    for lo, hi in slices(data, offsets, SLICE_BYTES):
        part = data[lo:hi]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~BLANK[part]
        first = np.zeros(len(part) + 1, bool)  # where another text begins
        cuts = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")] - lo
        first[cuts] = True
        begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        up, down = _POWERS.get(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.multiply(_LETTER[part], up[: len(part)], out=total[1:])
        np.cumsum(total, out=total)
        found.append(mix((total[end] - total[begin]) * down[begin]))
        starts_at.append(begin + lo)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets)


def distinct_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word shingles, sorted by hash: ``hashes, bounds`` as in ``word_hashes``.

    A row with fewer than ``width`` words has one shingle, its whole word
    sequence; a row without words has none.
    """
    words, bounds = word_hashes(column)
    weights = np.multiply.accumulate(np.full(width, _BASE, np.uint64))
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k, weight in enumerate(weights):
        rolled += words[k : k + len(rolled)] * weight
    rolled = mix(rolled)
    parts, sizes = [], np.zeros(len(bounds), np.int64)
    for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if hi - lo >= width:
            own = np.sort(rolled[lo : hi - width + 1])
            new = own[1:] != own[:-1]
            if not new.all():
                own = own[np.concatenate(([True], new))]
        elif hi > lo:
            own = mix((words[lo:hi] * weights[: hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
        else:
            continue
        parts.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(parts or [rolled[:0]]), np.cumsum(sizes)
