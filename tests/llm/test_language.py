import itertools
import math

from roomledger.llm import language

WORDS = {"en": "the house and water with this that from have", "de": "das haus und wasser mit dieser nicht von haben", "fr": "la maison et eau avec cette pas depuis avoir"}


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": (0.1, 0.2), "▁a": (0.2, 0.1), "a": (0.3, 0.1), "b": (0.1, 0.3), "ab": (0.2, 0.2), "▁ab": (0.1, 0.1)}
    model = language.PieceModel(["x", "y"], pieces)
    text = "▁abab"
    for lang in (0, 1):
        total = 0.0
        for cuts in itertools.product([0, 1], repeat=len(text) - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
            total += math.prod(pieces.get(text[a:b], (0, 0))[lang] for a, b in zip(edges, edges[1:]))
        assert math.isclose(model.words(["b", "abab", ""])[1][lang], math.log(total), rel_tol=1e-9)


def test_very_long_words_keep_their_order():
    model = language.PieceModel(["x", "y"], {"▁": (0.5, 0.5), "a": (0.3, 0.1), "b": (0.1, 0.3)})
    (x, y), _ = model.words(["a" * 5000, "b"])
    assert math.isclose(x - y, 5000 * math.log(3), rel_tol=1e-6)


def test_held_out_documents_and_odd_rows(spark):
    rows = [(i, " ".join(f"{w} {w[::-1]}" if (i + k) % 3 else w.title() for k, w in enumerate(WORDS[lang].split())), lang) for i in range(90) for lang in [list(WORDS)[i % 3]]]
    odd = [(1000, None, "en"), (1001, "", "en"), (1002, "12 34 !? \n", "de"), (1003, "das wasser " * 3000, None), (None, "the water and the house", "en"), (1004, "x" * 3000, "fr")]
    docs = spark.createDataFrame([(*r, "clash", 0.5) for r in rows + odd * 2], "doc_id long, text string, lang string, lang_pred string, score double")
    model = language.train_language_model(docs.where(~language.held_out()), language.vocabulary())
    got = language.identify(docs, model).collect()
    assert len(got) == len(rows) + 2 * len(odd)
    truth = {r[0]: r[2] for r in rows}
    assert all(r.lang_pred == truth[r.doc_id] and 0.5 < r.score <= 1 for r in got if r.doc_id in truth)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "de", "en"]
    nothing = language.train_language_model(docs.limit(0), language.vocabulary())
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_words_without_spaces_train_the_model(spark):
    import random

    rng = random.Random(1)
    long = lambda signs: "".join(rng.choices(signs, k=400))
    docs = [(i, long("abc") if i % 2 else long("abd"), "c" if i % 2 else "d") for i in range(60)]
    model = language.train_language_model(spark.createDataFrame(docs, "doc_id long, text string, lang string"), ["a", "b", "c", "d", "ab"])
    frame = spark.createDataFrame([(1, long("abc")), (2, long("abd"))], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(frame, model).orderBy("doc_id").collect()] == ["c", "d"]
