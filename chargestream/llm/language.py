"""Language of texts from several pieces of evidence, joined by Bayes' rule.

* The text: likelihoods of its byte trigrams under each language, learned from
  the rows that declare one.
* The language that the markup declares, which is right most of the time.
* Where it was found: how often each language occurs at its host, smoothed
  towards the host's address suffix (``.de``, ``.org``), and that towards all
  rows.  A row's own declaration is not counted in its host's prior.

One more hypothesis, ``und``, says that the text is in no language at all: it
gives all trigrams the same likelihood.  Texts without letters end there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.urls import host_of
from chargestream.llm.words import LOWER, text_bytes
from chargestream.llm.workers import frugal
from chargestream.scratch import stored
from chargestream.sources import read_table

LANGUAGES = ("de", "en", "es", "fr")
BUCKETS = 1 << 15
SLICE = 1 << 20
INDEPENDENT = 0.3  # neighbouring trigrams share bytes, so each counts for less than one observation
DECLARED_RIGHT = 0.9
PRIOR_ROWS = 20.0  # a suffix's prior weighs as much as so many rows of a host


def _trigrams(data: np.ndarray) -> np.ndarray:
    x = LOWER[data].astype(np.uint32)
    return ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def _by_text(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and trigrams of each text, long texts in slices."""
    data, offsets = text_bytes(column)
    for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(lo, max(lo, hi - 2), SLICE):
            yield i, _trigrams(data[at : min(hi, at + SLICE + 2)])


def learn_trigrams(rows: DataFrame, languages: Sequence[str] = LANGUAGES) -> np.ndarray:
    """Log-likelihood of each trigram bucket under each language, and under ``und`` in the last column."""

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for b in batches:
            declared = b.column(0).to_pylist()
            for i, seen in _by_text(b.column(1)):
                total[languages.index(declared[i])] += np.bincount(seen, minlength=BUCKETS)
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(bucket), pa.array(total[language, bucket])], ["language", "bucket", "n"]
        )

    told = rows.where(F.col("declared").isin(*languages)).select("declared", "text")
    counts = told.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((BUCKETS, len(languages) + 1), 0.1)
    for r in counts.collect():  # at most a row for each language and bucket
        table[r.bucket, r.language] += r.n
    table[:, -1] = 1
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def text_evidence(table: np.ndarray, text: str | Column) -> Column:
    """Log-likelihoods of whole texts, one for each column of ``table``."""

    @F.arrow_udf("array<double>")
    @frugal
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = np.zeros((len(column), table.shape[1]))
            for i, seen in _by_text(column):
                out[i] += INDEPENDENT * table[seen].sum(axis=0, dtype=float)
            yield pa.array(list(out), pa.list_(pa.float64()))

    return weigh(text)


def host_priors(rows: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """``host, seen, prior``: declared languages at each host, and its suffix's smoothed shares."""

    def total(columns: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, columns)

    counts = [F.sum((F.col("declared") == x).cast("double")).alias(x) for x in languages]
    add = [F.coalesce(F.sum(x), F.lit(0.0)).alias(f"_{x}") for x in languages]
    hosts = stored(rows.groupBy("host", "suffix").agg(*counts).fillna(0.0, list(languages)), "hosts")
    overall = hosts.agg(*add).first()
    share = [(n + 1) / (sum(overall) + len(languages)) for n in overall]
    suffixes = hosts.groupBy(F.col("suffix").alias("_suffix")).agg(*add)
    n = total([F.col(f"_{x}") for x in languages])
    prior = F.array(*[(F.col(f"_{x}") + PRIOR_ROWS * s) / (n + PRIOR_ROWS) for x, s in zip(languages, share, strict=True)])
    joined = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")))
    return joined.select(F.col("host").alias("_host"), F.col("suffix").alias("_suffix"), F.array(*languages).alias("_seen"), prior.alias("_prior"))


def identify(rows: DataFrame, languages: Sequence[str] = LANGUAGES, least: float = 0.5) -> DataFrame:
    """``rows`` with ``language``, its probability ``confidence``, and ``accepted``.

    ``rows``: ``text, declared, host, suffix`` and any other columns; each of
    the four may be NULL and is then no evidence.  Accepted are rows in one of
    ``languages`` with a probability of at least ``least``; texts of fewer than
    three bytes are ``und`` and are not.
    """
    table = learn_trigrams(rows, languages)
    priors = stored(host_priors(rows, languages), "host-priors")  # its true size decides how it is joined
    short = F.octet_length(F.coalesce("text", F.lit(""))) < 3
    rows = rows.withColumns({"_text": text_evidence(table, "text"), "_short": short})
    rows = rows.join(priors, F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")), "left")
    own = lambda x: F.coalesce((F.col("declared") == x).cast("double"), F.lit(0.0))
    itself = F.coalesce(F.col("declared").isin(*languages), F.lit(False)).cast("double")
    others = F.greatest(F.aggregate("_seen", F.lit(0.0), lambda a, b: a + b) - itself, F.lit(0.0))
    weights = []
    for i, x in enumerate(languages):
        found = (F.col("_seen")[i] - own(x) + PRIOR_ROWS * F.col("_prior")[i]) / (others + PRIOR_ROWS)
        told = F.when(F.col("declared").isin(*languages), F.when(F.col("declared") == x, DECLARED_RIGHT).otherwise((1 - DECLARED_RIGHT) / len(languages)))
        weights.append(F.col("_text")[i] + F.log(found) + F.log(F.coalesce(told, F.lit(1.0))))
    nothing = F.col("_text")[len(languages)] + F.log(F.lit(0.01))
    nothing = F.when(F.col("_short"), 1000.0).otherwise(nothing)
    names = [*languages, "und"]
    rows = rows.withColumn("_all", F.array(*weights, nothing))
    rows = rows.withColumn("_best", F.array_max("_all"))
    shares = F.aggregate("_all", F.lit(0.0), lambda a, w: a + F.exp(w - F.col("_best")))
    language = F.array(*map(F.lit, names))[F.array_position("_all", F.col("_best")).cast("int") - 1]
    rows = rows.withColumns({"language": language, "confidence": 1 / shares})
    rows = rows.withColumn("accepted", (F.col("language") != "und") & (F.col("confidence") >= least))
    return rows.drop("_text", "_short", "_host", "_suffix", "_seen", "_prior", "_all", "_best")


def declared_code(code: Column) -> Column:
    """``en`` from ``en``, ``EN-us`` or ``en_GB``; NULL where no code is given."""
    found = F.lower(F.regexp_extract(code, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(found != "", found)


def page_rows(pages: DataFrame) -> DataFrame:
    """``page_id`` and the evidence in raw pages: visible text, markup language, host and suffix."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", 1)
    host = host_of(F.col("url"))
    return pages.select("page_id", text.alias("text"), declared_code(declared).alias("declared"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))


def document_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the evidence in documents; a source stands for the host and has no suffix."""
    return docs.select("doc_id", "text", declared_code(F.col("lang")).alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def in_known_language(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents whose language is accepted, with the columns they have."""
    own = {c: f"_{i}" for i, c in enumerate(docs.columns)}  # no column of ``docs`` can clash
    evidence = {"text": F.col(own[text]), "declared": declared_code(F.col(own[lang])), "host": F.col(own[source]), "suffix": F.lit(None).cast("string")}
    known = identify(docs.toDF(*own.values()).withColumns(evidence)).where("accepted")
    return known.select(*[F.col(new).alias(c) for c, new in own.items()])


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every raw page and every document, found with one model."""
    docs = document_rows(read_table(spark, tables_dir, "documents"))
    rows = docs.unionByName(page_rows(read_table(spark, tables_dir, "pages")), allowMissingColumns=True)
    return identify(rows).select("doc_id", "page_id", "language", "confidence", "accepted")
