import re
from collections import Counter

import numpy as np
import pyarrow as pa

from roomledger.llm import quality

TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three",
    "a b c d e f a b c d e",
    "Same line here\nSame line here\n\n\nSame line here \nother # $ x|y",
    "é ü \x1c ñandú 100% <b>",
    " ".join(["word"] * 40),
    "x " * 3000 + "tail",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_counts_equal_a_plain_count():
    got = quality.text_counts(pa.array(TEXTS))
    rows = list(zip(*(got[c].tolist() for c in quality.COUNTS[:5])))
    assert rows == [plain_counts(t) for t in TEXTS]


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(3000) < 0.1)).astype(float)
    trees = quality.train_trees(x, y, np.array([-1, 0]), trees=20)
    assert ((trees.probability(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.97
    for other in (0.1, 0.5, 0.9):
        line = trees.probability(np.column_stack([np.linspace(0, 1, 200), np.full(200, other)]))
        assert (np.diff(line) <= 1e-12).all()


def test_documents_with_odd_rows(spark):
    good = "The quick brown fox number {0} jumps over lazy dog {0} while seven other animals watch it closely"
    bad = "x{0} | y{0} | z{0} | a{0} | b{0} | c{0} | d{0} | e{0} | f{0}"
    rows = [(i, (good if i % 2 else bad).format(i), None, "extra") for i in range(400)]
    rows += [(1000 + i, t, "x", None) for i, t in enumerate(TEXTS)] + [(None, good.format(5), None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, n_words string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None), (7, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(got) == len(rows)
    held_out = [r for r in got if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert all(r.kept == bool(r.doc_id % 2) for r in held_out)
    assert [r.kept for r in got if r.doc_id is None] == [True, True]
    assert all(r.base_failed and not r.kept for r in got if r.doc_id in (1000, 1001, 1002, 1003, 1007))
    assert quality.score_quality(docs.limit(0), quality.train_quality(docs.limit(0), labels)).count() == 0
