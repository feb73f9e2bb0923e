import numpy as np
from pyspark.sql import functions as F

from chargestream.llm import language, quality


def test_gradients_match_differences():
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 110, n).astype(np.uint8) for n in (3, 150, 400)]
    labels = np.array([0, 1, 1], np.float32)
    net = {k: v.astype(np.float64) for k, v in quality._new_network(rng).items()}

    def loss():
        p = quality.score_texts(net, texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = quality._gradients(net, texts, labels)
    quality_step = 1e-3
    for name in net:
        flat = np.argmax(np.abs(grads[name]))
        at = np.unravel_index(flat, net[name].shape)
        value = net[name][at]
        net[name][at] = value + quality_step
        up = loss()
        net[name][at] = value - quality_step
        down = loss()
        net[name][at] = value
        assert abs((up - down) / (2 * quality_step) - grads[name][at]) < 0.05 * abs(grads[name][at]) + 1e-4, name


def test_quality_on_held_out_documents(spark, data_dir):
    scored = quality.document_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted")).collect()
    share = dict(rows)
    assert share[1] > 0.98 and share[0] < 0.1


def test_odd_texts_are_scored(spark):
    # Made-up texts; the longest spans several slices.
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "x"), (3, "good words " * 30_000), (3, "é")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (9, None)], "doc_id long, quality int")
    net = quality.fit(*quality.labelled_sample(docs, labels), steps=5)
    got = docs.select(quality.quality_score(net, "text").alias("p")).collect()
    assert len(got) == 5 and all(0 <= r.p <= 1 for r in got)
    none = quality.fit(*quality.labelled_sample(docs, labels.limit(0)))
    assert docs.select(quality.quality_score(none, "text").alias("p")).collect()[0].p == 0.5


def test_languages_of_pages_and_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = language.corpus_languages(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "n_chars")
    right, kept = got.join(docs, "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.97 and kept > 0.99
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", F.regexp_extract("url", "//[^/]*/([a-z]+)/", 1).alias("lang"))
    assert got.join(pages, "page_id").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_each_piece_of_evidence(spark):
    # Made-up rows: enough to learn from, then one for each kind of evidence, then odd ones.
    rows = [(100 + i, "the cat and the dog were here " * 3, "en", "a.uk", "uk") for i in range(60)]
    rows += [(200 + i, "der Hund und die Katze waren hier " * 3, "de", "b.de", "de") for i in range(60)]
    rows += [
        (1, "und die Katze war der Hund", None, None, None),
        (2, "123", "de", None, None),
        (3, "xx yy", None, "b.de", "de"),
        (4, "xx yy", None, "new.de", "de"),
        (5, None, "en", "a.uk", "uk"),
        (6, "", None, None, None),
        (7, "=#0q" * 50, "tlh", "a.uk", "uk"),
    ]
    docs = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    got = {r.id: r for r in language.identify(docs.withColumn("language", F.lit("clash"))).collect()}
    assert len(got) == len(rows)
    assert [got[i].language for i in range(1, 8)] == ["de", "de", "de", "de", "und", "und", "und"]
    assert got[1].accepted and not got[5].accepted and not got[7].accepted
    assert language.identify(docs.limit(0)).count() == 0


def test_undeclared_junk_is_judged_alike_at_large_and_small_hosts(spark):
    # Made-up rows: two hosts with the same texts, one with fifty times as many, and the same junk at both.
    text = "the cat and the dog were here " * 3
    rows = [(text, "en", "large.uk", "uk")] * 3000 + [(text, "en", "small.uk", "uk")] * 60
    junk = ["xqz", "xqzjkvw", "xqzjkvwp", "xqzjkvwpf", "the xqzjkvwpf"]
    rows += [(x, None, host, "uk") for x in junk for host in ("large.uk", "small.uk")]
    got = language.identify(spark.createDataFrame(rows, "text string, declared string, host string, suffix string")).where("declared IS NULL")
    found = {(r.host, r.text): (r.language, r.accepted) for r in got.collect()}
    assert [found["large.uk", x] for x in junk] == [found["small.uk", x] for x in junk]
