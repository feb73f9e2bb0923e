import hashlib
import zlib

from pyspark.sql import functions as F

from chargestream.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top of a list of hashes, and each one's siblings on the way up as (left, right)."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                step = "".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])
                for o in owners[i]:
                    paths[o].append(step)
        owners = [[o for i in run for o in owners[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def brute(rows):
    """``doc_id: (leaf, subroot, root, proof, folded root)`` for rows with different ids."""
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    below = {}
    for g in names:
        own = sorted(groups[g], key=lambda r: r["doc_id"])
        below[g] = own, *tree([leaf([r[f] for f in fields]) for r in own])
    root, upper = tree([below[g][1] for g in names])
    out = {}
    for g, above in zip(names, upper, strict=True):
        own, subroot, paths = below[g]
        for r, path in zip(own, paths, strict=True):
            path, text = path + above, r["text"]
            if text is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf([*[r[f] for f in fields[:-1]], text])
            for left, right in path:
                node = h(left, node, right)
            out[r["doc_id"]] = leaf([r[f] for f in fields]), subroot, root, h(*[a + b for a, b in path]), node
    return out


def manifest_of(spark, rows, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    return merkle.document_proofs(spark, str(tmp_path)).collect()


def test_manifest_matches_plain_hashing(spark, tmp_path):
    # Made-up rows: groups of 1, 8, 9, 64 and 600 rows, one without a name, one with an empty name.
    sizes = {None: 9, "": 1, "de": 600, "en": 64, "é": 8, "𝒳": 1, "z": 2}
    rows = [
        dict(doc_id=i * 7 % 5003, text=[None, "", "Ab Cé", "x" * 50_000][i % 4], lang=lang, source=[None, "web"][i % 2], n_chars=i)
        for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))
    ]
    want, got = brute(rows), manifest_of(spark, rows, tmp_path)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    assert {r.verified for r in got} == {True, False}


def test_one_row_is_its_own_root(spark, tmp_path):
    row = dict(doc_id=1, text="a", lang=None, source=None, n_chars=None)
    (got,) = manifest_of(spark, [row], tmp_path)
    assert got.leaf == got.subroot == got.root == got.folded_root and got.verified
    assert got.proof_sha256 == h()


def test_empty_table(spark, tmp_path):
    assert manifest_of(spark, [], tmp_path) == []


def test_blocks_of_windows_and_repeated_rows(spark):
    # More nodes than one window block, many of them equal.
    n = merkle.BLOCK + 77
    leaves = spark.range(n).select(F.lit("g").alias("tree"), (F.col("id") % 5).alias("key"), F.sha2((F.col("id") % 5).cast("string"), 256).alias("hash"))
    got = merkle.manifest(leaves, ["key"]).withColumn("top", merkle.folded(F.col("hash"), F.col("path")))
    hashes = [h(str(k)) for k in range(5) for _ in range(k, n, 5)]
    root, _ = tree(hashes)
    assert [r.asDict() for r in got.groupBy("root", "top").count().collect()] == [{"root": root, "top": root, "count": n}]
