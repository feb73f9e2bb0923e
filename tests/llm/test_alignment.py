import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chargestream.llm import alignment, bytebpe


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def groups_of(tokenizers, text):
    """Groups as (A ids, B ids), by comparing the byte ends of all tokens."""
    a, b = tokenizers
    if not text:
        return []
    letters = bytebpe.byte_letters()
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    out, left, right = [], [], []
    i = j = at_a = at_b = 0
    while i < len(a_ids) or j < len(b_ids):
        if at_a <= at_b and i < len(a_ids):
            left.append(a_ids[i])
            at_a, i = at_a + len(a_bytes[i]), i + 1
        else:
            right.append(b_ids[j])
            at_b, j = at_b + len(b_bytes[j]), j + 1
        if at_a == at_b:
            out.append((left, right))
            left, right = [], []
    return out


def test_groups_and_counts_match_a_walk_over_each_text(spark, tokenizers, tmp_path):
    rnd = random.Random(5)
    bits = ["a", "the ", "unbelievable ", " ", "\n", "\t", "é", "Straße ", "'s ", "1234", "<|endoftext|>", "<s>", "𝒳", "你好 ", "..", "▁", "\xa0", "\0"]
    texts = [None, "", " ", "  two  blanks ", "▁", "word " * 3000, "x" * 5000]
    texts += ["".join(rnd.choice(bits) for _ in range(rnd.randrange(60))) for _ in range(300)] + ["repeated row"] * 3
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in alignment.document_alignment(spark, str(tmp_path)).collect()}
    want = [groups_of(tokenizers, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for own in want for a, b in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, own in enumerate(want):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        linked = [(a[-1], b[-1]) for a, b in own]
        assert got[i].asDict() == {
            "doc_id": i,
            "n_a": sum(len(a) for a, _ in own),
            "n_b": sum(len(b) for _, b in own),
            "n_groups": len(own),
            "n_links": len(own),
            "n_best": sum(counts[p] == highest[p[1]] for p in linked),
            "count_sum": sum(counts[p] for p in linked),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if written else "",
        }, texts[i]


def test_long_texts_are_read_in_parts(tokenizers, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        aligner = alignment.Aligner.ready(a.read(), b.read())
    text = "Some words,  two blanks\n and é lines 'll do. " * 40
    (whole,) = aligner.align_all([text])
    monkeypatch.setattr(alignment, "parts", lambda t: bytebpe.parts(t, 50))
    (cut,) = aligner.align_all([text])
    assert len(list(bytebpe.parts(text, 50))) > 10
    assert (cut.n_a, cut.n_b, cut.groups, cut.links.tolist()) == (whole.n_a, whole.n_b, whole.groups, whole.links.tolist())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).collect() == []
