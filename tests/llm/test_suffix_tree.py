import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roomledger.llm import blocks, suffix_tree


def test_tree_keeps_only_contexts_that_diverge():
    n, d = suffix_tree.CLASSES, suffix_tree.DEPTH
    counts = np.zeros([n] * (d + 1))
    counts[..., 1:5] = 10.0  # the same after every context
    flat = suffix_tree.grow_tree(counts)
    assert np.allclose(flat, flat[(0,) * d])
    counts[..., 3, 1] += 500  # after class 3 comes class 1
    counts[..., 7, 3, 4] += 5000  # unless class 7 stood before it
    tree = suffix_tree.grow_tree(counts)
    assert np.allclose(tree.sum(axis=-1), 1)
    assert tree[2, 2, 3].argmax() == 1 and tree[2, 7, 3].argmax() == 4
    assert np.allclose(tree[5, 7, 3], tree[6, 7, 3])


def test_known_and_unknown_words_share_each_class():
    model = suffix_tree.LanguageModel(np.full([suffix_tree.CLASSES] * 4, 1 / suffix_tree.CLASSES), *(np.full(suffix_tree.CLASSES, x) for x in (10.0, 3.0, 0.4)))
    shares = 10 ** model.log10(np.full(4, 9), np.array([7, 2, 1, 0]))  # three known words and all unknown ones
    assert math.isclose(shares.sum(), 1 / suffix_tree.CLASSES)


def test_contexts_do_not_reach_over_texts():
    alone = suffix_tree.Tokens(pa.array(["x yy z"])).states
    among = suffix_tree.Tokens(pa.array(["aa bb cc dd", "", None, "x yy z", "ee"]))
    assert among.states[among.text == 3].tolist() == alone.tolist()


def test_base_scores_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setitem(blocks.Blocks.__init__.__kwdefaults__, "block_bytes", 20_000)
    rng = random.Random(8)
    vocabulary = {"en": [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"], "de": [f"{a}{b}lich" for a in "klmnp" for b in "aeiou"]}
    docs = [(i, " ".join(rng.choice(vocabulary["en" if i % 2 else "de"]) if rng.random() < 0.95 else f"new{rng.random()}" for _ in range(rng.randrange(5, 80)))) for i in range(600)]
    docs += [(700, None), (701, ""), (702, "BAING Baing\tÄ É"), (703, "x " * 5000), (None, "baing"), (None, "baing"), (3, docs[3][1])]
    frame = spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, trained string, part int")
    training = ~suffix_tree.held_out() & (F.col("doc_id") != 703)
    got = suffix_tree.score_texts(frame, training).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    trained = Counter((r.doc_id) for r in got if r.trained)
    counts = Counter(w for d, t in docs if d in trained for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    texts = dict(docs)
    for r in got:
        words = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held_out = [r for r in got if not r.trained and r.doc_id is not None and r.doc_id < 700]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out) and len(held_out) > 40
    assert len(got) == len(docs)
    assert suffix_tree.score_texts(frame.limit(0), training).count() == 0
    nothing = suffix_tree.score_texts(frame.limit(5), F.lit(False)).first()
    assert nothing.train_tokens == 0 and nothing.n_known == 0 and np.isfinite(nothing.score)


def test_repeated_phrases_are_recognised(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"{a}{b}{c}ing" for a in "bcdfg" for b in "aeiou" for c in "klmnp"]  # all of one class
    phrases = [[rng.choice(words) for _ in range(6)] for _ in range(40)]
    docs = [(i, " ".join(w for _ in range(10) for w in rng.choice(phrases))) for i in range(300)]
    shuffled = docs[0][1].split()
    rng.shuffle(shuffled)
    docs += [(1000, docs[0][1]), (1001, " ".join(shuffled))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    scores = []
    for size in (20_000, 1 << 30):  # many blocks, then one
        monkeypatch.setitem(blocks.Blocks.__init__.__kwdefaults__, "block_bytes", size)
        scores.append({r.doc_id: r.score for r in suffix_tree.score_texts(frame, F.col("doc_id") < 1000).collect()})
    assert scores[0][1000] > 0.6 * scores[0][1001]
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-4) for i in scores[0])
