import random
import re

import numpy as np

from chargestream.llm import jaccard


def brute(rows):
    """Component of each row by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (k, _) in enumerate(rows):
        low[find(i)] = min(k, low.get(find(i), k))
    return sorted((k, len(s), low[find(i)]) for i, ((k, _), s) in enumerate(zip(rows, sets, strict=True)))


def test_groups_match_all_pairs(spark):
    rnd = random.Random(2)
    word = lambda: f"w{rnd.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "One", "one", "a b c", "A b\tc", "a b c d"]
    for _ in range(8):  # made-up chains of near-copies around the limit, most with a common passage
        text = [word() for _ in range(rnd.randrange(20, 160))] + passage * rnd.randrange(2)
        for _ in range(18):
            copy = list(text)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * rnd.choice([1, 1, 1, 3])
            text = copy if rnd.random() < 0.5 else text
    rows = [(i, t) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    got = jaccard.similar_groups(spark.createDataFrame(rows + rows[:3], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute(rows + rows[:3])


def test_texts_stay_whatever_their_ids(spark):
    # Made-up texts: ten that share nothing, each without an id, under a common id and under its own; then copies.
    text = lambda i: " ".join(f"t{i}w{k}" for k in range(30))
    rows = [(None, text(i)) for i in range(10)] + [(5, text(i)) for i in range(10, 20)] + [(i, text(i)) for i in range(20, 30)]
    copies = [(None, text(0)), (None, text(1) + " more"), (5, text(10)), (40, text(2)), (41, text(20) + " more"), (None, text(21)), (5, None), (6, "")]
    got = jaccard.one_of_each_group(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()
    kept = [(r.doc_id, r.text) for r in got if r.text]
    assert sorted(t.removesuffix(" more") for _, t in kept) == sorted(text(i) for i in range(30))
    assert {(40, text(2)), (20, text(20)), (21, text(21))} <= set(kept)
    assert len(got) == 32


def test_no_documents(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_lose_no_link(spark):
    rnd, rows = np.random.default_rng(3), []
    for size in (1, 5, 63, 64, 65, 400, 3000):
        for change in (0, 0.02, 0.1, 0.12, 0.3, 1):
            a = np.unique(rnd.integers(0, 1 << 62, size).astype(np.uint64))
            new = rnd.integers(0, 1 << 62, int(size * change)).astype(np.uint64)
            b = np.unique(np.concatenate([a[len(new) // 2 :], new]))
            words = [np.frombuffer(jaccard._parity(x), np.int64).tolist() for x in (a, b)]
            rows.append((len(a), len(b), *words, bool(100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)))))
    pairs = spark.createDataFrame(rows, "n_a long, n_b long, of_a array<long>, of_b array<long>, linked boolean")
    got = [(r.linked, r.may) for r in pairs.withColumn("may", jaccard._may_be_similar(80)).collect()]
    assert (True, False) not in got
    assert got.count((True, True)) > 10 and got.count((False, False)) > 10
