import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from chargestream.llm import genetic


def sequences_of(rows):
    lying = defaultdict(list)
    for r in rows:
        lying[r.sequence_id].append((r.offset, r.length))
    for own in lying.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    return lying


def test_pieces_are_the_tokenizers_and_lie_without_gaps(spark):
    rnd = random.Random(2)
    words = ["the", "Straße", "x1", "<|endoftext|>", "\n", "", "𝒳", "déjà", "unbelievable"]
    texts = [None, "", " "] + [" ".join(rnd.choices(words, k=rnd.randrange(900))) for _ in range(150)] + ["word " * 4000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    file = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    rows = genetic.pack_whole(docs, file).collect()
    sequences_of(rows)
    tokenizer, pieces = Tokenizer.from_file(file), defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = [pieces[i][k] for k in range(len(pieces[i]))]
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [r.length for r in own[1:]] == [1024] * (len(own) - 1) and len(own) == -(-len(ids) // 1024)
        for r in own:
            assert len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(ids[r.start :][: r.length].tobytes())
    assert genetic.pack_whole(docs.limit(0), file).count() == 0


def test_islands_stay_close_to_the_least_number_of_sequences(spark, monkeypatch, data_dir):
    monkeypatch.setattr(genetic, "ISLAND", 250)
    rows = genetic.document_bins(spark, f"{data_dir}/sf0.01").collect()
    least = -(-sum(r.length for r in rows) // 1024)
    assert least <= len(sequences_of(rows)) <= least * 1.01 + 4


def test_evolution_keeps_every_piece_and_beats_best_fit():
    rnd = random.Random(4)
    lengths = [rnd.randrange(150, 700) for _ in range(1500)]
    start = genetic.best_fit([], sorted(lengths, reverse=True), 1024)
    other = genetic.best_fit([], [rnd.randrange(1, 1024) for _ in range(1500)], 1024)  # from an island with other pieces
    best = genetic.evolve(lengths, [other], 1024, 100, rnd)
    for packing in (start, best):
        assert Counter(x for own in packing for x in own) == Counter(lengths)
        assert max(map(sum, packing)) <= 1024
    assert len(best) <= len(start) and genetic.fitness(best) > genetic.fitness(start)
