import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chargestream.llm import rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 20 or 100 * len(covered) > 30 * len(words),
    }


def test_measures_match_a_plain_count(spark):
    rnd = random.Random(3)
    # Made-up texts: short vocabularies repeat windows; odd blanks, symbols and letters beyond the basic plane.
    texts = [None, "", "  \n ", "one", "\x0b a\x0c\r\n#x <b> 𝒳𝒳 é́ \x85", "is " * 500, "a b c d e f g h " * 2]
    texts += ["".join(rnd.choice(["a", "b ", "b\n", " c$ ", "\t", "the "]) for _ in range(n)) for n in range(0, 900, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: r.asDict() for r in rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        want = brute(text)
        assert {k: got[i][k] for k in want} == want, text
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_good_documents_stay_and_junk_goes(spark, data_dir):
    kept = rules.document_rules(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    share = dict(
        kept.where("n_words >= 20").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect()
    )
    assert share[1] > 0.97 and share[0] < 0.6


def test_no_user_function_and_no_shuffle(spark, data_dir):
    plan = rules.document_rules(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
