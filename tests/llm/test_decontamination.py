import random

import numpy as np
import pyarrow as pa

from roomledger.llm import decontamination as d


def plain_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (d.MATCH if x == y else d.MISMATCH), h[i - 1][j] + d.GAP, h[i][j - 1] + d.GAP)
    return max(map(max, h))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 5, rng.integers(0, 14)) for _ in range(2))
        assert d.align(a, b)[0] == plain_score(a.tolist(), b.tolist())


def test_finds_copies_and_leaves_clean_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(30)) for i in range(20)] + [(90, "too short"), (91, None), (92, ""), (0, "the of and " * 10)]
    docs, planted = [], {}
    for i in range(300):
        body = text(rng.randrange(20, 300)).split() + ["the", "of", "and"]
        if i % 10 == 0:
            item = i // 10 % 20
            copy = [w.upper() + "," if k % 9 else "changed" for k, w in enumerate(items[item][1].split())]
            at = rng.randrange(len(body))
            body[at:at] = copy
            planted[i] = (item, at)
        docs.append((i, " ".join(body)))
    docs += [(1000, None), (1001, ""), (1002, items[3][1] * 2), (None, items[4][1]), (None, items[4][1])]
    frame = spark.createDataFrame([(*x, "s", 1.0) for x in docs], "doc_id long, text string, item_id string, score double")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = d.find_copies(frame, benchmark).collect()
    assert {r.doc_id for r in got} == {*planted, 1002, None} and sum(r.doc_id is None for r in got) == 2
    for r in got:
        if r.doc_id in planted:
            item, at = planted[r.doc_id]
            assert r.item_id == item and abs(r.first_word - at) <= 2 and abs(r.end_word - at - 30) <= 2 and 0.6 <= r.score < 1
    clean = d.without_copies(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted({*range(300), 1000, 1001} - planted.keys())
    assert d.find_copies(frame, benchmark.limit(0)).count() == 0 == d.find_copies(frame.limit(0), benchmark).count()


def test_finds_copies_with_a_fifth_of_their_words_replaced(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, [rng.choice(words) for _ in range(40)]) for i in range(60)]
    # made-up edits; every item also has three whole copies, so what an edited copy keeps is not rare
    edited = {i: [rng.choice(words) if rng.random() < 0.2 else w for w in item] for i, item in items}
    number = lambda text: np.array([int(w[1:]) for w in text])
    expected = {i for i, item in items if d.align(number(item), number(edited[i]))[0] >= d.MIN_SCORE * d.MATCH * len(item)}
    docs = [*edited.items(), *((1000 * k + i, item) for i, item in items for k in (1, 2, 3))]
    frame, benchmark = (spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id")))
    got = d.find_copies(frame, benchmark).collect()
    assert len(expected) > 40 and {r.doc_id for r in got if r.doc_id < 1000} == expected
    assert all(r.item_id == r.doc_id % 1000 for r in got)


def test_case_makes_no_difference_in_any_script():
    text = "Über die Straße führt später ein schöner Weg, où l'été s'achève; Ёлка стоит у моря ὁ λόγος"
    plain, capitals, spaced = d.folded_words(pa.array([text, text.upper(), None])), d.folded_words(pa.array([text.upper()])), d.folded_words(pa.array([b"\xff\xc9 A"]))
    count = plain.counts[0]
    assert plain.counts.tolist() == [count, count, 0] and spaced.counts.tolist() == [2]
    assert plain.hashes()[:count].tolist() == plain.hashes()[count:].tolist() == capitals.hashes().tolist()
    items = d.read_items([(7, text)])
    assert [c[:3] for c in d._copies(items, pa.array(["", text.upper()]))] == [(1, 0, 1.0)]
