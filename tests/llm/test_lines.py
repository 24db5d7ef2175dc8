import random

from roomledger.llm import lines


def plain(docs, m):
    """Every run of m lines compared with all earlier ones."""
    seen, out = {}, {}
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is None, d[0])):
        rows = (text or "").split("\n")
        solid = [i for i, x in enumerate(rows) if x.strip()]
        gone = set()
        for k in range(len(solid) - m + 1):
            run = tuple(rows[i] for i in solid[k : k + m])
            if run in seen:
                gone.update(solid[k : k + m])
            seen.setdefault(run, (doc_id, k))
        out[doc_id] = (None if text is None else "\n".join(x for i, x in enumerate(rows) if i not in gone), len(gone))
    return out


def test_equals_comparison_of_all_runs(spark):
    rng = random.Random(5)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c c", "", "  ", f"own {i}"]) for _ in range(rng.randrange(12)))) for i in range(150)]
    docs += [(500, None), (501, ""), (502, "\n".join(["same"] * 400)), (503, "x\ny\nz\nw"), (504, "x\n\ny\nz\nv"), (None, "x\ny\nz")]
    frame = spark.createDataFrame([(*d, "s", 7, 8) for d in docs + docs[:3] + docs[-2:]], "doc_id long, text string, rank string, at int, n_removed int")
    for m in (1, 2, 3, 5):
        got = lines.remove_repeated_lines(frame, m)
        assert got.columns == frame.columns
        rows = got.collect()
        assert len(rows) == frame.count()
        expected = plain(docs, m)
        assert {r.doc_id: (r.text, r.n_removed) for r in rows} == expected
    assert lines.remove_repeated_lines(frame.limit(0)).count() == 0


def test_short_runs_of_many_words_are_copies_too(spark):
    rng = random.Random(9)
    pool = ["a", "b b", "c c c", "d d d d", "e e e e e e e", "", "f f\tf  f f f f f "]
    docs = [(i, "\n".join(rng.choice([*pool, f"own {i} {rng.random()}"]) for _ in range(rng.randrange(7)))) for i in range(80)]
    docs += [(500, "g " * 60 + "\nh"), (501, "i\n" + "g " * 60), (502, "g " * 60 + "\nh"), (503, "short\nline"), (504, "short\nline")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for m, words in ((3, 7), (5, 6), (3, lines.MIN_WORDS)):
        seen, expected = set(), {}
        for doc_id, text in docs:
            rows = text.split("\n")
            solid, gone = [i for i, x in enumerate(rows) if x.strip()], set()
            for n in range(1, m + 1):
                for k in range(len(solid) - n + 1):
                    run = tuple(rows[i] for i in solid[k : k + n])
                    if n == m or len(" ".join(run).split()) >= words:
                        gone.update(solid[k : k + n] if run in seen else ())
                        seen.add(run)
            expected[doc_id] = "\n".join(x for i, x in enumerate(rows) if i not in gone)
        got = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame, m, words).collect()}
        assert got == expected
    assert (got[501], got[502], got[504]) == ("i", "", "short\nline")


def test_ranks_sort_the_suffixes(spark):
    texts = ["b\na\nb\na", "a\nb\na\nc"]
    got = lines.repeated_suffixes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), 2).collect()
    by_rank = {}
    for r in got:
        by_rank.setdefault(r["rank"], set()).add(tuple(texts[r.doc_id].split("\n")[r["at"] : r["at"] + 2]))
    assert all(len(v) == 1 for v in by_rank.values())
    assert set().union(*by_rank.values()) == {("a", "b"), ("b", "a")}


def test_runs_are_as_long_as_the_copy(spark):
    rng = random.Random(4)
    source = [f"line {i}" for i in range(40)]
    docs, expected = [(0, "\n".join(source))], {}
    for i in range(1, 30):
        n = rng.randrange(3, 38)
        first = rng.randrange(40 - n)
        before = [f"own {i} {k}" for k in range(rng.randrange(3))]
        docs.append((i, "\n".join([*before, *source[first : first + n], f"end {i}"])))
        expected[i] = (len(before), len(before) + n - 1)
    suffixes = lines.repeated_suffixes(spark.createDataFrame(docs, "doc_id int, text string"))
    assert {r.doc_id: (r.first, r.last) for r in lines.repeated_runs(suffixes).collect()} == expected
    assert {r.length for r in suffixes.select("length").distinct().collect()} == {3, 4, 8, 16, 32}
