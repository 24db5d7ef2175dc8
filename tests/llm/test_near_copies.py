import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roomledger.llm import near_copies


def sets(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(1)
    drawn, real = [], []
    for _ in range(150):
        a = [f"w{rng.randrange(9999)}" for _ in range(400)]
        b = list(a)
        for i in rng.sample(range(400), rng.randrange(1, 30)):
            b[i] = "edited"
        shingles = near_copies.Shingles(pa.array([" ".join(a), " ".join(b)]))
        x, y = near_copies.samples(shingles, np.full(len(shingles.hash), 2.5), 2)
        drawn.append((x == y).mean())
        u, v = sets(" ".join(a)), sets(" ".join(b))
        real.append(len(u & v) / len(u | v))
    assert abs(np.mean(drawn) - np.mean(real)) < 0.02


def test_weighted_jaccard():
    make = lambda d: np.array(sorted(d.items()), dtype=near_copies._SHINGLE)
    assert np.isclose(near_copies.weighted_jaccard(make({1: 2, 2: 1}), make({1: 1, 3: 4})), 1 / (2 + 1 + 4))


def edited(rng, text, n):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = f"e{rng.random()}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [text(rng.randrange(30, 200)) for _ in range(150)]
    for i in range(0, 40, 4):
        texts += [texts[i]] * 3 + [edited(rng, texts[i], 1) for _ in range(6)]
    chain = text(300)
    for _ in range(12):  # each is close to the next, the ends are not
        texts.append(chain)
        chain = edited(rng, chain, 4)
    texts += ["one two", "one two", "a", "b c d e", None, None, "", "", " \n", "x " * 4000]
    rng.shuffle(texts)
    frame = spark.createDataFrame([(i, t, "s", "clash", 1) for i, t in enumerate(texts)] + [(None, "one two", None, None, None), (None, text(50), None, None, None), (None, text(60), None, None, None)], "doc_id long, text string, source string, key string, label int")
    shingles = [sets(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(shingles):
        for j in range(i):
            b = shingles[j]
            if a and b and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = {r.doc_id: r.class_id for r in near_copies.near_duplicate_classes(frame).where("doc_id is not null").collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    kept = near_copies.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({root(i) for i in range(len(texts))}) and ids.count(None) == 2
    twice = near_copies.drop_near_duplicates(frame.union(frame)).where("text rlike 'w'")
    assert twice.count() == kept.where("text rlike 'w'").count()
    assert near_copies.near_duplicate_classes(frame.limit(0)).count() == 0


def test_large_groups_are_never_paired_in_full(spark, monkeypatch):
    rng = random.Random(9)
    base = " ".join(f"w{i}" for i in range(120))
    frame = spark.createDataFrame([(i, edited(rng, base, 1)) for i in range(400)], "doc_id long, text string")
    compared = defaultdict(int)
    similar = near_copies._similar

    def count(pairs, *rest):
        compared["pairs"] += pairs.count()
        return similar(pairs, *rest)

    monkeypatch.setattr(near_copies, "_similar", count)
    classes = near_copies.near_duplicate_classes(frame).agg(F.countDistinct("class_id")).first()[0]
    assert classes == 1 and compared["pairs"] < 400 * near_copies.BANDS
