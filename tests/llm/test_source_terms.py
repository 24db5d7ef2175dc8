import random
import re
from collections import Counter, defaultdict

from roomledger.llm import source_terms

LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def divergences(docs, least):
    """The same result, term by term in plain Python."""
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(LETTERS, fold(text))
        groups[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang, docs_of in held.items():
        kept = [t for t, n in docs_of.items() if n >= least]
        sources = {s: c for (of, s), c in groups.items() if of == lang}
        all_counts = sum(sources.values(), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept))
        for s, c in sources.items():
            pairs = [(-sum(abs(share(c, t) - share(o, t)) for t in kept), other) for other, o in sources.items() if other != s]
            terms = [(share(all_counts, t) - share(c, t), t) for t in kept if c[t] > 0 and share(c, t) > share(all_counts, t)]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:50])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


def test_equals_plain_counts(spark, monkeypatch):
    rng = random.Random(4)
    words = [a + b for a in "bcdéfg" for b in ("a", "ei", "Ou", "ü", "语", "o1o", "i-i")] + ["x" * 300]
    docs = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(60))), rng.choice(["en", "de"]), rng.choice("stuv")) for _ in range(400)]
    docs += [(None, "en", "s"), ("ba ba", None, None), ("", "fr", "a"), ("only here", "fr", "b"), (None, "fr", None), ("ba " * 20000, "en", "hot")] + docs[:9]
    frame = spark.createDataFrame([(*d, 1, "t") for d in docs], "text string, lang string, source string, doc_id long, term string")
    expected = divergences(docs, 30)
    assert {part for _, _, part, *_ in expected} == {"pair", "term"}
    for held in (source_terms.HELD_ENTRIES, 40):  # in one go, and passed on often
        monkeypatch.setattr(source_terms, "HELD_ENTRIES", held)
        monkeypatch.setattr(source_terms, "FOLD_BYTES", 1 << 24 if held > 40 else 1000)
        got = source_terms.source_divergences(frame).collect()
        assert set(map(tuple, got)) == expected and len(got) == len(expected)
    assert source_terms.source_divergences(frame.limit(0)).count() == 0


def test_shares_are_exact_beyond_floats():
    import numpy as np

    counts = np.array([0, 7, 123_456_789_012, 999_999_999_999])
    total, terms = 3_000_000_000_001, 77_777
    expected = [1 + 10**9 * (int(c) + 5) // (total + 5 * terms) for c in counts]
    assert source_terms.shares(counts, total, terms).tolist() == expected
