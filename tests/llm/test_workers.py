import os

import pyarrow as pa

from chargestream.llm import packing
from chargestream.llm.workers import BATCH_BYTES, frugal


def resident_mb():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_freed_memory_is_returned_after_the_last_batch():
    last, size = [], 2000

    def work(batches):
        for n in batches:
            rows = [b"x" * size for _ in range(n)]
            last.append(b"x" * size)  # lies behind the rows, so the C library's heap cannot shrink by itself
            yield len(rows)

    before = resident_mb()
    assert list(frugal(work)(iter([150_000, 10]))) == [150_000, 10]
    assert resident_mb() < before + 60


def test_long_texts_reach_the_encoder_in_small_batches(spark, monkeypatch):
    largest = []

    def measured(df, name):
        sizes = df.sparkSession.range(0, 3000, 1, 1).selectExpr("id", "repeat('word ', 1000) AS text").mapInArrow(
            lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes]), pa.array([b.num_rows])], ["size", "n"]) for b in batches),
            "size long, n long",
        )
        largest.extend(sizes.collect())

    monkeypatch.setattr(packing, "stored", measured)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packing.token_pieces(spark.createDataFrame([], "doc_id long, text string"), file, "doc_id", "text", 2048)
    assert sum(r.n for r in largest) == 3000 and max(r.size for r in largest) < 3 << 20
    assert spark.conf.get(BATCH_BYTES, None) is None
