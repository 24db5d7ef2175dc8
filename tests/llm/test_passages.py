import random
import re

import pytest

from roomledger.llm import blocks, passages


def plain(docs, size):
    """Every window compared with all that start earlier."""
    words = [(d if d is not None else float("inf"), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first = {}
    for d, w in words:
        for i in range(len(w) - size + 1):
            key = tuple(w[i : i + size])
            first[key] = min(first.get(key, (d, i)), (d, i))
    out = []
    for (d, w), (doc_id, _) in zip(words, docs):
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i : i + size])] < (d, i) for j in range(i, i + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, first", [(20, 5), (4, 4), (8, 2)])
def test_equals_comparison_of_all_windows(spark, monkeypatch, window, first):
    monkeypatch.setitem(blocks.Blocks.__init__.__kwdefaults__, "block_bytes", 3000)
    rng = random.Random(window)
    passage = [f"p{i}" for i in range(60)]
    docs = []
    for i in range(120):
        text = [rng.choice("abcdefgh") + rng.choice("xyz") * (i % 3) for _ in range(rng.randrange(60))]
        if i % 3 == 0:
            a = rng.randrange(40)
            text[len(text) // 2 : len(text) // 2] = passage[a : a + rng.randrange(10, 40)]
        docs.append((i, " ".join(text) + rng.choice(["", "\n", "\t x"])))
    docs += [(200, None), (201, ""), (202, "same " * 500), (203, docs[3][1]), (None, " ".join(passage)), (None, " ".join(passage)), (5, docs[5][1]), (5, docs[6][1])]
    frame = spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, block int, key binary")
    got = passages.remove_repeated_passages(frame, window, first).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, window)
    assert passages.remove_repeated_passages(frame.limit(0), window, first).count() == 0
