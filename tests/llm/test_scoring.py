import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chargestream.llm import scoring, trie


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]


def brute(rows):
    """Base and model score of each text from plain counts."""
    seen = [tokens(t) for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    one, two = Counter(w for t in seen for w in t), Counter(p for t in seen for p in zip([None, *t], t))
    three = Counter(p for t in seen for p in zip([None, None, *t], [None, *t], t))
    n, v = sum(one.values()), len(one)
    out = []
    for i, text in rows:
        t = tokens(text)
        base = sum(math.log10((one[w] + 1) / (n + v + 1)) for w in t)
        q = lambda w: ((one[w] - scoring.DISCOUNT) if one[w] else scoring.DISCOUNT * v + 1) / (n + 1)
        score = 0
        for k, (x, y, z) in enumerate(zip([None, None, *t], [None, *t], t)):
            pair = (two[y, z] + scoring.PAIR_PRIOR * q(z)) / (one[y] + scoring.PAIR_PRIOR)
            before = two[x, y] if k else one[None]
            score += math.log10((three[x, y, z] + scoring.TRIPLE_PRIOR * pair) / (before + scoring.TRIPLE_PRIOR))
        out.append((i, len(t), sum(one[w] > 0 for w in t), n, base, score))
    return sorted(out)


@pytest.mark.parametrize("size", [3_000_000, 500])
def test_scores_match_plain_counts(spark, monkeypatch, size):
    monkeypatch.setattr(scoring, "SHARD_TOKENS", size)
    rng = np.random.default_rng(1)
    # Made-up texts with one very frequent word, then odd ones and a repeated row.
    rows = [(i, " ".join(rng.choice(["The", "the", *"abcdefgh", f"w{i}"], rng.integers(0, 60)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "\t\n"), (903, "new words only"), (904, "the " * 3000), rows[5]]
    got = scoring.score_corpus(spark.createDataFrame(rows, "doc_id long, text string"), scoring.F.expr("crc32(cast(doc_id as string)) % 7 = 2"))
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got.collect())
    for a, b in zip(got, brute(rows), strict=True):
        assert a[:4] == b[:4]
        rounding = trie.STEP * a[1]  # each term is off by one step at most
        assert a[4] == pytest.approx(b[4], rel=1e-6) and a[5] == pytest.approx(b[5], rel=1e-9, abs=rounding)


def test_sorted_numbers_come_back():
    rng = np.random.default_rng(2)
    for top in (3, 1000, 2**40, 2**64 - 1):
        for n in (1, 2, 500):
            x = np.sort(rng.integers(0, top, n, np.uint64, endpoint=True))
            assert (trie.Sorted(*trie.encode_sorted(x))[np.arange(n)] == x).all()


def test_small_counts_are_kept_exactly():
    n = np.arange(1, 2000)
    assert (trie.count_table()[trie.quantise(n)] == n).all()


def test_model_beats_single_words_on_held_out_texts(spark, data_dir):
    got = scoring.document_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    model, base = got.selectExpr("sum(score)", "sum(base_score)").first()
    assert model > base


def test_no_documents(spark):
    assert scoring.score_corpus(spark.createDataFrame([], "doc_id long, text string"), scoring.F.lit(False)).count() == 0
