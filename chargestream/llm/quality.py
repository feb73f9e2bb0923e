"""Quality classifier: a small convolutional network over the bytes of whole texts.

First, filters over 8 bytes run along the text.  Their strongest answers in
each chunk of 128 bytes describe the chunk; chunks overlap by half and cover
the text to its end.  Then filters over chunks run, and the strongest answer
of each in the whole text goes into one probability.  The second layer sees
what a chunk lacks, too, so that monotonous passages stand out.

The network is fitted with numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargestream.llm.words import text_bytes
from chargestream.llm.workers import frugal
from chargestream.sources import read_table

REACH, STRIDE, HOP = 8, 2, 64  # bytes: of a filter, between its places, between chunks
DEPTH, LOW, HIGH = 8, 32, 32  # numbers: of values for a byte, of filters on bytes, of filters on chunks
SLICE_BYTES = 1 << 17


def _new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return {
        "bytes": draw(1, 256, DEPTH),
        "low": draw((REACH * DEPTH) ** -0.5, REACH // STRIDE, STRIDE * DEPTH, LOW),
        "low0": np.zeros(LOW, np.float32),
        "high": draw(LOW**-0.5, LOW, HIGH),
        "high0": np.zeros(HIGH, np.float32),
        "out": draw(HIGH**-0.5, HIGH),
        "out0": np.zeros(1, np.float32),
    }


def _layout(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each followed by zeros to a full hop, and each one's first hop."""
    hops = np.array([-(-(len(t) + REACH) // HOP) for t in texts])
    first = np.concatenate(([0], np.cumsum(hops)))
    data = np.zeros(first[-1] * HOP + REACH, np.uint8)
    for t, at in zip(texts, first.tolist(), strict=False):
        data[at * HOP : at * HOP + len(t)] = t
    return data, first


def _answers(net: dict[str, np.ndarray], data: np.ndarray) -> np.ndarray:
    """What each byte filter says at each of its places: hops x places x filters."""
    seen = net["bytes"][data].reshape(-1, STRIDE * DEPTH)
    places = (len(data) - REACH) // STRIDE
    said = seen[:places] @ net["low"][0]
    for k in range(1, REACH // STRIDE):
        said += seen[k : k + places] @ net["low"][k]
    return said.reshape(-1, HOP // STRIDE, LOW)


def _chunks(hops: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The stronger answer of each hop and the next one of the same text."""
    after = np.roll(hops, -1, axis=0)
    after[last] = hops[last]
    return np.maximum(hops, after)


def _pool(net: dict[str, np.ndarray], data: np.ndarray, last: np.ndarray) -> np.ndarray:
    hops = np.maximum(_answers(net, data).max(axis=1) + net["low0"], 0)
    return np.maximum(_chunks(hops, last) @ net["high"] + net["high0"], 0)


def score_texts(net: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Probability of label 1 for each text, given as its bytes; long texts are read in slices."""
    strongest = np.zeros((len(texts), HIGH), np.float32)
    parts, owner, held = [], [], 0
    step = SLICE_BYTES - HOP  # slices share a hop, so that no chunk is lost between them

    def flush() -> None:
        data, first = _layout(parts)
        pooled = np.maximum.reduceat(_pool(net, data, first[1:] - 1), first[:-1], axis=0)
        np.maximum.at(strongest, owner, pooled)
        parts.clear()
        owner.clear()

    for i, text in enumerate(texts):
        for lo in range(0, max(1, len(text) - HOP), step):
            parts.append(text[lo : lo + SLICE_BYTES])
            owner.append(i)
            held += len(parts[-1])
            if held >= SLICE_BYTES:
                flush()
                held = 0
    if parts:
        flush()
    return 1 / (1 + np.exp(-(strongest @ net["out"] + net["out0"]).astype(float)))


def _gradients(net: dict[str, np.ndarray], texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the log loss; each maximum passes its gradient to the place it came from."""
    data, first = _layout(texts)
    last = first[1:] - 1
    said = _answers(net, data)
    best = said.argmax(axis=1)
    hops = np.maximum(np.take_along_axis(said, best[:, None], 1)[:, 0] + net["low0"], 0)
    chunks = _chunks(hops, last)
    high = np.maximum(chunks @ net["high"] + net["high0"], 0)
    top = np.stack([a + high[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:], strict=True)])  # text x filter
    pooled = high[top, np.arange(HIGH)]
    error = (1 / (1 + np.exp(-(pooled @ net["out"] + net["out0"]))) - labels) / len(texts)
    back = error[:, None] * net["out"] * (pooled > 0)
    grads = {"out": pooled.T @ error, "out0": error.sum(keepdims=True), "high0": back.sum(axis=0)}
    grads["high"] = np.einsum("tgf,tg->fg", chunks[top], back)
    at_chunk = np.zeros_like(chunks)
    np.add.at(at_chunk, top.reshape(-1), (back[:, :, None] * net["high"].T).reshape(-1, LOW))
    own = chunks == hops
    at_hop = at_chunk * own
    at_hop[1:] += (at_chunk * ~own)[:-1]
    hop, kernel = np.nonzero(at_hop * (hops > 0))
    g = at_hop[hop, kernel]
    grads["low0"] = np.bincount(kernel, g, LOW)
    start = hop * HOP + best[hop, kernel] * STRIDE
    window = data[start[:, None] + np.arange(REACH)]  # bytes that the winning filters saw
    seen = net["bytes"][window].reshape(len(start), -1)
    low = net["low"].reshape(REACH * DEPTH, LOW)
    grads["low"] = np.stack([g[kernel == k] @ seen[kernel == k] for k in range(LOW)], 1).reshape(net["low"].shape)
    to_bytes = (g[:, None] * low.T[kernel]).reshape(-1, DEPTH)
    code = window.reshape(-1)
    grads["bytes"] = np.stack([np.bincount(code, to_bytes[:, d], 256) for d in range(DEPTH)], 1)
    return grads


def fit(texts: list[bytes], labels: list[int], steps: int = 500, batch: int = 32, rate: float = 0.004, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the network by Adam; each batch holds both labels in equal parts where both exist."""
    rng = np.random.default_rng(seed)
    net, data, y = _new_network(rng), [np.frombuffer(t, np.uint8) for t in texts], np.asarray(labels, np.float32)
    classes = [c for c in (np.flatnonzero(y == v) for v in (0, 1)) if len(c)]
    if len(classes) < 2:  # one label only: its probability for every text
        net["out"][:] = 0
        net["out0"][:] = 3 * (2 * y[0] - 1) if len(y) else 0
        return net
    prior = np.log(len(classes[1]) / len(classes[0]))
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        grads = _gradients(net, [data[i] for i in rows], y[rows])
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            scale = rate * min(1, 2 * (1 - step / (steps + 1)))
            net[k] -= scale * (mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    net["out0"] += np.float32(prior)  # the batches were balanced, the texts are not
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 200_000) -> tuple[list[bytes], list[int]]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``docs``: ``doc_id, text``; ``labels``: ``doc_id, quality``.  Texts of over
    ``longest`` bytes are left out of the fit (never of the scoring).
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= longest)
    found = short.join(F.broadcast(chosen), "doc_id").collect()  # both sides of the join end at ``rows`` rows
    found.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text.encode() for r in found], [r.quality for r in found]


def quality_score(net: dict[str, np.ndarray], text: str | Column) -> Column:
    """Probability of label 1 for whole texts; NULL counts as empty."""

    @F.arrow_udf("double")
    @frugal
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            data, offsets = text_bytes(column)
            texts = [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.array(score_texts(net, texts))

    return score(text)


def held_out(key: str = "doc_id") -> Column:
    """The quarter of documents that fitting never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit on labelled documents outside the held-out quarter."""
    return fit(*labelled_sample(docs, labels.where(~held_out())))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; 0.7 and over predicts label 1."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(net, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
