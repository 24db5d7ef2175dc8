import os
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np

from roomledger.llm import packing

TEXTS = [None, "", "  two  spaces \n\n\tend ", "don't stop'll 123abc ... <|endoftext|> x", "　wide\xa0\x85\x1c\x1dodd​ é 漢字 🙂🙂", "word " * 5000, "a" * 5000, "\n" * 50 + "x", "x  \n y", "   z"]


@lru_cache
def tokenizer():
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out.encode_special_tokens = True
    return out


def plain_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def test_units_give_the_same_ids_as_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_UNITS", 300)  # so that the encoder forgets and meets units again
    rng, signs = random.Random(9), "ab's'ré,. -_(){}\n\t 12²½語`\"’ıß́🙂\u00a0\u0b95\u0bcdIIⅣ①_"
    texts = [*TEXTS, *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000))]
    encoder = packing.Encoder(packing.tokenizer_definition())
    for i in range(0, len(texts), 100):
        got = encoder.encode([t or "" for t in texts[i : i + 100]])
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [plain_ids(t)[:-1] for t in texts[i : i + 100]]


def test_sum_of_squares_takes_the_cheapest_gap():
    rng = np.random.default_rng(3)
    sequences, fill = packing.OpenSequences(12), {}
    for size in rng.integers(1, 13, 500).tolist():
        gaps = np.bincount([12 - x for x in fill.values() if x < 12], minlength=13)
        cost = {}
        for gap in {12 - x for x in fill.values() if 12 - x >= size} - {0} or {12}:
            after = gaps.copy()
            after[gap] -= gap < 12
            after[gap - size] += 1
            cost[gap] = int((after[1:] ** 2).sum())
        sequence, offset = sequences.place(size)
        assert fill.get(sequence, 0) == offset and offset + size <= 12
        assert cost[12 - offset] == min(cost.values())
        fill[sequence] = offset + size


def test_round_trip_with_odd_rows(spark):
    rows = [(i, t, "s", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[5], None, 2), (None, "no id", None, 3)] + [(100 + i, "some words here " * (i % 90), None, 4) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int")
    got = packing.pack_documents(docs, packing.tokenizer_definition(), group_docs=200).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= 1024
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.piece, ids))
    for placed in sequences.values():
        assert [a for a, _ in sorted(placed)] == np.cumsum([0, *(n for _, n in sorted(placed))])[:-1].tolist()
        assert sum(n for _, n in placed) <= 1024
    for doc_id, text, *_ in rows:
        if doc_id != 0:
            pieces = sorted(texts[doc_id])
            assert sum((p[2] for p in pieces), []) == plain_ids(text)
            assert [p[1] for p in pieces] == list(range(len(pieces)))
            assert all(len(p[2]) == 1024 for p in pieces[1:])
    total = sum(r.length for r in got)
    assert len(sequences) <= total / 1024 * 1.02 + 2
    assert packing.pack_documents(docs.limit(0), packing.tokenizer_definition()).count() == 0
