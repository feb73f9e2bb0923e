import re

import numpy as np
import pyarrow as pa

from chargestream.llm import words

# Made-up texts, odd ones included.
TEXTS = ["The cat  sat\ton the MAT", None, "", " \n ", "a", "the cat sat on the mat", "é É x", "a b a b a b a b a b", "\x0bz\x0c"]


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def test_words_match_the_pattern(monkeypatch):
    texts = TEXTS + ["w" * 90 + " tail", "x " * 200]
    for size in (1 << 18, 16):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        hashes, bounds = words.word_hashes(pa.array(texts))
        seen = {}
        for i, text in enumerate(texts):
            own = hashes[bounds[i] : bounds[i + 1]]
            assert len(own) == len(plain(text)), (size, text)
            for word, h in zip(plain(text), own, strict=True):
                assert seen.setdefault(word, h) == h
        assert len(set(seen.values())) == len(seen)


def test_distinct_shingles():
    hashes, bounds = words.distinct_shingles(pa.array(TEXTS), 5)
    seen = {}
    for i, text in enumerate(TEXTS):
        w = plain(text)
        want = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        own = hashes[bounds[i] : bounds[i + 1]]
        assert len(own) == len(want) and np.all(own[:-1] < own[1:])
        assert seen.setdefault(frozenset(want), own.tobytes()) == own.tobytes()
    assert len(set(seen.values())) == len(seen)


def test_no_rows():
    assert len(words.word_hashes(pa.array([], pa.string()))[0]) == 0
