import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from chargestream.llm import mixing, sharding

# Made-up documents: odd rows, ties, repeated rows, and a source that holds most of them.
DOCS = [(i, f"Word {i} " * (i % 9), "big" if i % 3 else f"s{i % 4}", i) for i in range(400)]
DOCS += [(400, None, None, 0), (401, "", "s1", 0), (402, "  \n", "é", 0), (403, "x " * 5000, "long", 0), (5, DOCS[5][1], DOCS[5][2], 5)]
SCHEMA = "doc_id long, text string, source string, size long"


def plain_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        j = int((b + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return b


def test_jump_hash():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    for n in (1, 2, 24, 1000):
        assert sharding.jump(keys, n).tolist() == [plain_jump(int(k), n) for k in keys]


def test_shards_are_gapless_and_grow_into_the_new_one(spark, tmp_path):
    docs = spark.createDataFrame(DOCS, SCHEMA).withColumnRenamed("source", "shard")  # a clashing name
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in DOCS)
    text = {r[0]: (r[1] or "").encode() for r in DOCS}
    slots = defaultdict(list)
    for r in got:
        assert (r["size"], r.text_crc32) == (len(text[r.doc_id]) + 8, zlib.crc32(text[r.doc_id]))
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), "doc_id", 3).count() == 0


def test_mixed_documents_are_whole(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    takes = [r.doc_id for r in mixing.mix(docs).collect() for _ in r.takes]
    text, rows = {r[0]: r[1] for r in DOCS}, got.collect()
    assert sorted(r.doc_id for r in rows) == sorted(takes)
    assert all(text[r.doc_id] == r.text for r in rows)


def test_texts_move_once_into_order_and_once_to_their_shard(spark, tmp_path, capsys):
    spark.createDataFrame(DOCS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        mixing.mixed_documents(docs).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    text = f"_{docs.columns.index('text')}#"  # the mix numbers the columns
    assert len([columns for columns in moved if text in columns]) == 2


def test_targets_share_out_what_full_sources_leave():
    assert mixing.targets([10, 1000, 100], [3, 1, 2], 1.5, 2).tolist() == [20, 1445, 200]
    assert mixing.targets([0, 0], [3, 1], 1.5, 2).tolist() == [0, 0]


def test_mix_meets_every_target(spark, tmp_path):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    assert sorted(got) == sorted(mixing.document_mix(spark, str(tmp_path)).collect())
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in DOCS)
    source, words = {r[0]: r[2] for r in DOCS}, {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in DOCS}
    taken, target, longest = Counter(), {}, Counter()
    for r in got:
        assert r["size"] == words[r.doc_id] and r.taken == len(r.shards) * r["size"] <= 2 * r["size"]
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r["size"])
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= longest[s] / 2 + 1 for s, t in target.items())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_of_the_mix_are_even(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'ten words ' || repeat('w ', 8) AS text", "IF(id % 3 = 0, 'a', 'b') AS source")
    rows = mixing.mix(docs, shards=4, block_words=50).selectExpr("source", "inline(takes)").groupBy("shard").count().collect()
    counts = [r["count"] for r in rows]
    assert len(counts) == 4 and sum(counts) == 9000
    assert max(counts) - min(counts) < 0.05 * 2250


def test_equal_ids_with_different_texts_are_taken_alike(spark):
    rows = [(1, " ".join(["w"] * n), "a", 0) for n in range(1, 60)]
    taken = [
        sorted((r["size"], len(r.takes)) for r in mixing.mix(spark.createDataFrame(order, SCHEMA)).collect()) for order in (rows, rows[::-1])
    ]
    assert taken[0] == taken[1]


def test_split_blocks_is_exact():
    got = mixing.split_blocks(np.array([7, 0, 1000]), 5, np.random.default_rng(2))
    assert got.sum(axis=0).tolist() == [7, 0, 1000] and np.ptp(got.sum(axis=1)) <= 2
