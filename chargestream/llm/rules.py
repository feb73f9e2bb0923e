"""Quality rules as one Spark projection.

The rule table names a measure and the range in which a text is kept.  It is
compiled, with the measures, into built-in column functions; no user function
runs, and no row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.sources import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Measure, least and greatest value of a kept text.
RULES = (
    ("mean_word_length", 2.5, 12.0),
    ("symbols_per_word", 0.0, 0.1),
    ("stop_word_share", 0.03, 1.0),
    ("repeated_line_share", 0.0, 0.3),
)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux dans du elle en est et la le les pas pour par que qui sur un une "
    "con de del el es las lo los no por se su y"
).split()


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    numbered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
        return F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1))

    # A one-element array hands the sorted list to the inner function, so that it is built once.
    places = F.flatten(F.transform(F.array(numbered), lambda rows: F.transform(repeated(rows), lambda x: x["i"])))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def cover(so_far: Column, i: Column) -> Column:
        return F.struct((so_far["words"] + i + WINDOW - F.greatest(i, so_far["end"])).alias("words"), (i + WINDOW).alias("end"))

    return F.aggregate(F.sort_array(places), start, cover, lambda x: x["words"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules and reports use; columns of these names are replaced.

    NULL counts as an empty text.  Without words, the ratios are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
    docs = docs.withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    n = F.size("_words")
    windows = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    docs = docs.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            "_windows": F.when(n >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")),
        }
    )
    none = F.size("_windows") == F.size(F.array_distinct("_windows"))
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return docs.withColumns(
        {
            "n_repeat_words": F.when(none, 0).otherwise(_repeated_words(F.col("_windows"))).cast("long"),
            "mean_word_length": ratio("word_chars", "n_words"),
            "symbols_per_word": ratio("n_symbols", "n_words"),
            "stop_word_share": ratio("n_stop_words", "n_words"),
            "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        }
    ).drop("_words", "_lines", "_windows")


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """``measure`` plus ``base_failed``, ``broken_rule`` (the first one, or NULL) and ``kept``.

    A text fails the base test with fewer than 20 words, or with over 30 % of
    its words in repeated 8-word windows; so empty and NULL texts fail.
    """
    measured = measure(docs, text)
    broken = F.coalesce(*[F.when(~F.col(name).between(low, high), F.lit(name)) for name, low, high in rules])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "broken_rule": broken})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rule"]
    return apply_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", *columns)
