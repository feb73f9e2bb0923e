"""Byte-level BPE tokenizers read from their JSON file, for whole texts of any length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How GPT-2 style tokenizers cut a text before merging bytes; \\p classes are Unicode's.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

_READY: dict[str, ByteBpe] = {}  # by file content; lives as long as the Python worker


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each but the first beginning with the single blank before a word.

    No token of the tokenizers used here reaches from one word over such a
    blank into the next, so parts can be encoded on their own.
    """
    start = 0
    while len(text) - start > size:
        cut = _BETWEEN_WORDS.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    turn for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Token ids of texts, equal to those of the ``tokenizers`` library for the same file.

    Merges follow the order of ids, as in every vocabulary of this kind.
    """

    def __init__(self, content: str):
        import tiktoken

        spec, letters = json.loads(content), byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token

    @classmethod
    def ready(cls, content: str) -> ByteBpe:
        """The tokenizer of this file content, built once per Python worker."""
        if content not in _READY:
            _READY[content] = cls(content)
        return _READY[content]

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of the whole text.  With ``special``, texts of special tokens become those; else they are plain text."""
        allowed = "all" if special else set()
        found = [self.encoding.encode_to_numpy(p, allowed_special=allowed, disallowed_special=()) for p in parts(text)]
        return found[0] if len(found) == 1 else np.concatenate(found)


class WordBpe:
    """Token ids of words of letters, by a vocabulary that marks the ends of words.

    A word's last byte and the end mark are one symbol to begin with.  A
    blank stands for the mark here, so that many words, joined by blanks, are
    encoded at once.
    """

    def __init__(self, content: str):
        import tiktoken

        spec, letters = json.loads(content), byte_letters()
        mark, special = spec["model"]["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
        ranks, self.closes = {}, np.zeros(1 + max(spec["model"]["vocab"].values()), bool)
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                self.closes[i] = token.endswith(mark)
                ranks[bytes(map(letters.__getitem__, token.removesuffix(mark))) + b" " * bool(self.closes[i])] = i
        self.encoding = tiktoken.Encoding("word-bpe", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each followed by a blank, and where each word's end."""
        ids = self.encoding.encode_to_numpy(words, disallowed_special=())
        return ids, np.flatnonzero(self.closes[ids]) + 1


def blocks(sizes: Sequence[int], limit: int = PART) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours that add up to at most ``limit``; one that is larger stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def text_blocks(column: pa.Array, limit: int = PART) -> Iterator[tuple[int, list[str | None]]]:
    """A column's texts, about ``limit`` bytes at a time, with the first one's row number."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    for lo, hi in blocks(sizes, limit):
        yield lo, column.slice(lo, hi - lo).to_pylist()
