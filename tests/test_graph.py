import random

from chargestream.operators.graph import components, connected_components


def brute(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_random_links_with_nulls_self_links_and_repeats(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    edges += edges[:20] + [(None, 3), (7, 7), (4, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == brute(edges)


def test_chain_of_several_hundred_users(spark):
    order = list(range(600))
    random.Random(1).shuffle(order)
    links = [(f"u{order[i + d]:04d}", f"device{i}") for i in range(599) for d in (0, 1)]
    users = spark.createDataFrame([(f"u{i:04d}",) for i in range(601)], "user string")
    got = {r.user: r.label for r in components(spark.createDataFrame(links, "user string, attr string"), users).collect()}
    assert got == {f"u{i:04d}": "u0000" for i in range(600)} | {"u0600": "u0600"}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
