import math

import numpy as np
import pytest

from chargestream.llm import vectors


def brute(rows):
    """Links by comparing all pairs."""
    ok = [r for r in rows if r[2] is not None and r[1] and all(v is not None and math.isfinite(v) for v in r[1]) and any(r[1])]
    links, root = {i: 0 for i in range(len(ok))}, list(range(len(ok)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    unit = [np.float32(r[1]).astype(float) / np.linalg.norm(np.float32(r[1]).astype(float)) for r in ok]
    for i, a in enumerate(ok):
        for j, b in enumerate(ok[:i]):
            if a[2] == b[2] and len(a[1]) == len(b[1]) and unit[i] @ unit[j] >= 0.98:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    low = {}
    for i, r in enumerate(ok):
        low[find(i)] = min(r[0], low.get(find(i), r[0]))
    out = [(r[0], links[i], low[find(i)]) for i, r in enumerate(ok)]
    return sorted(out + [(r[0], 0, r[0]) for r in rows if not any(r is x for x in ok)])


def test_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(12):  # made-up clusters around the limit, with equal vectors
        middle = rng.normal(size=24)
        for _ in range(25):
            x = (middle + rng.normal(size=24) * rng.choice([0.02, 0.12])).astype(np.float32).tolist()
            rows += [(len(rows) + k, x, int(rng.integers(2))) for k in range(rng.integers(1, 3))]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 24, 1), (2003, [math.nan] * 24, 1), (2004, [None, 1.0], 1)]
    rows += [(2005, rows[0][1], None), (2006, [1.0, 2.0], 1), (2007, [1.0, 2.0], 1), (2008, [math.inf, 1.0], 1), rows[0]]
    for block in (1000, 7):
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute(rows)


@pytest.mark.parametrize("dims", [24, 64])
def test_near_pairs_share_a_direction(dims):
    rng = np.random.default_rng(9)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 8000, dims)))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + math.sqrt(1 - 0.98**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    books = vectors.codebooks(dims)
    both = zip(vectors.near_directions(x, books), vectors.near_directions(y, books), strict=True)
    assert all(len(np.intersect1d(a, b)) > 0 for a, b in both)


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
