import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chargestream.llm import packing

# Made-up documents: odd blanks and letters, ties, repeated rows, and one far longer than a sequence.
DOCS = [(i, f"Some words, number {i % 7}. " * (i * 13 % 90)) for i in range(150)]
DOCS += [(200, None), (201, ""), (202, " \n\t\x1c a\x85b　c  é ́x I'll 12ab, a., b,. É, x.́ Ab's. ,,"), (203, "Grün 日本 " * 9000), (7, DOCS[7][1])]

# Made-up texts with the tokenizer's added tokens, alone, within words and in another case.
DOCS += [(204, "one <|endoftext|> two<|startoftext|> <|endoftext|>. x<|endoftext|>y, end."), (205, "One, <|ENDOFTEXT|> Two<|endoftext|>, <|StartOfText|>.")]


FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(monkeypatch):
    # Made-up texts: capitals that a combining mark joins, apostrophes and marks in all orders, signs among letters.
    texts = [t for _, t in DOCS[-8:]] + ["J̌ T̈x É́", "a'b'll (don't',s) '','ve", "É×é÷ß 1½²2", "\x0ba\x7fb — “c”,", "x≠y≮|endoftext|>"]
    encoder, tokenizer = packing.Encoder(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE)
    for size in (3, 50, 1 << 21):
        monkeypatch.setattr(packing, "SLICE_BYTES", size)
        ids, bounds = encoder.encode(pa.array(texts))
        for i, t in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]


def test_only_marks_and_digits_need_the_tokenizer_itself():
    encoder, seen = packing.Encoder(open(FILE, encoding="utf-8").read()), []

    class Counted:
        def encode_batch_fast(self, words, **how):
            seen.extend(words)
            return tokenizer.encode_batch_fast(words, **how)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counted()
    encoder.encode(pa.array([f'("École{a}{b}", {a}x-{b}é. {i}km' for i, (a, b) in enumerate(zip("abcdefgh" * 50, "stuvwxyzä" * 45, strict=False))]))
    assert len(seen) == len(set(seen)) < 20


def test_histogram_is_covered_exactly():
    rng = np.random.default_rng(0)
    for width, scale in ((2048, 10**8), (2048, 3), (64, 50), (1, 5)):
        counts = {int(n): int(rng.integers(1, scale * (1 + (n == 777)))) for n in rng.integers(1, width + 1, 1500)}
        patterns = packing.pack_histogram(counts, width)
        assert len(patterns) < 60_000
        total = sum(n * c for n, c in counts.items())
        assert patterns[:, 4].max() <= total // width + width.bit_length()


def test_pieces_and_sequences(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("start", packing.F.lit("clash")).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = packing.document_sequences(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in DOCS}
    pieces, packs = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        packs[r.sequence_id].append((r.offset, r.length))
    for k, own in pieces.items():
        copies = sum(d[0] == k for d in DOCS)
        covered = np.zeros(len(ids[k]), int)
        for s, n in own:
            covered[s : s + n] += 1
        assert (covered == copies).all()
    assert set(pieces) == set(ids) and sorted(packs) == list(range(len(packs)))
    for own in packs.values():
        end = 0
        for offset, n in sorted(own):
            assert offset == end
            end += n
        assert end <= 2048 and end & (end - 1) == 0
    assert len(rows) < 2.2 * len(packs) + len(DOCS)


def test_no_documents(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0
