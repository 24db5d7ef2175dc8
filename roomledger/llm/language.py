"""Language identification by segmentation-marginalised unigrams.

The pieces of a fixed public vocabulary get one probability per language.  A
word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, which a forward pass over the word's characters finds.
Training needs no segmented text either: expected piece counts over all
segmentations (expectation maximisation) make the next probabilities.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import slices

UNDETERMINED = "und"
#: About so many documents of each language train the model, chosen by the hash of their id.
TRAIN_DOCS = 1_000
ROUNDS = 2
#: A task forgets the words it has scored once it holds so many.
CACHED_WORDS = 100_000
#: Texts scored together; their common words are looked up once.
SLICE_BYTES = 1 << 20
_WORD_START = "▁"
_UNKNOWN = 1e-9


def vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """The pieces of a public vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return sorted({model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not special(i)})


class PieceModel:
    """Piece probabilities of each language, and the forward pass over many words at once."""

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...]]):
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        keyed = sorted((self._key(p), values) for p, values in pieces.items())
        self.keys = np.array([k for k, _ in keyed], dtype=np.uint64)
        self.values = np.array([v for _, v in keyed]).reshape(len(keyed), len(languages))
        self.maybe = np.zeros(1 << 20, dtype=bool)  # tells most strings that are no piece from the others
        self.maybe[self.keys >> np.uint64(44)] = True

    @staticmethod
    def _key(piece: str) -> int:
        h = np.zeros(1, dtype=np.uint64)
        for c in piece:
            h = _extend(h, np.uint64(ord(c)))
        return int(h[0])

    def words(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, over all segmentations."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        size = np.array([len(words[i]) + 1 for i in order], dtype=np.int64)
        codes = np.frombuffer("".join(_WORD_START + words[i] for i in order).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        start = np.cumsum(size) - size
        n, out, scale = len(self.languages), np.zeros((len(words), len(self.languages))), np.zeros((len(words), len(self.languages)))
        alive = lambda length: int(np.searchsorted(-size, -length, side="right"))  # words with so many characters
        forward = deque([np.ones((len(words), n))])  # of the current position and those that its pieces lead to
        for begin in range(int(size.max(initial=0)) + 1):
            here = forward.popleft()
            if begin % 8 == 0:  # long words would underflow
                top = here.copy()
                top[top == 0] = 1.0
                scale[: len(top)] += np.log(top)
                here = here / top
                for f in forward:
                    f /= top[: len(f)]
            going = alive(begin + 1)
            out[order[going : len(here)]] = np.log(np.maximum(here[going:], 1e-300)) + scale[going : len(here)]
            h = np.zeros(going, dtype=np.uint64)
            for end in range(begin + 1, begin + self.longest + 1):
                if not (m := alive(end)):
                    break
                if len(forward) < end - begin:
                    forward.append(np.zeros((m, n)))
                h = _extend(h[:m], codes[start[:m] + end - 1])
                at = np.flatnonzero(self.maybe[h >> np.uint64(44)])
                found = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
                real = self.keys[found] == h[at] if len(self.keys) else np.zeros(0, dtype=bool)
                at, found = at[real], found[real]
                forward[end - begin - 1][at] += here[at] * self.values[found]
                if end == begin + 1:  # any single character may stand for itself
                    other = np.ones(m, dtype=bool)
                    other[at] = False
                    forward[0][other] += here[:m][other] * _UNKNOWN
        return out


def _extend(h: np.ndarray, codes: np.ndarray | np.uint64) -> np.ndarray:
    """Hashes of strings that have grown by a character."""
    h = (h ^ codes) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _expected(word: str, pieces: dict[str, float], longest: int) -> Iterator[tuple[str, float]]:
    """How often each piece is expected in a word, over all its segmentations."""
    text = _WORD_START + word
    n = len(text)
    arcs = [
        (i, j, text[i:j], pieces.get(text[i:j], _UNKNOWN if j - i == 1 else 0.0)) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1)
    ]
    arcs = [a for a in arcs if a[3]]
    forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for i, j, _, p in arcs:
        forward[j] += forward[i] * p
    for i, j, _, p in reversed(arcs):
        backward[i] += p * backward[j]
    for i, j, piece, p in arcs if forward[n] else ():
        if piece in pieces:
            yield piece, forward[i] * p * backward[j] / forward[n]


def train_language_model(docs: DataFrame, pieces: list[str], docs_per_language: int = TRAIN_DOCS, rounds: int = ROUNDS) -> PieceModel:
    """Learn piece probabilities from ``text`` and ``lang``.

    About ``docs_per_language`` documents of each language take part; rows
    without text or language are ignored.  Very long words, such as sentences of
    scripts without spaces, are cut into parts of 64 characters.  The expected counts are summed by
    Spark, and only one number per piece and language reaches the driver.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel([], {})
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\S{1,64})"))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .persist()
    )
    longest = max(map(len, pieces))
    model: dict[str, dict[str, float]] = {lang: dict.fromkeys(pieces, 1 / len(pieces)) for lang in languages}
    for _ in range(rounds):

        def expect(frames: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[str, str], float] = defaultdict(float)
            for frame in frames:
                for lang, word, n in frame.itertuples(index=False):
                    for piece, part in _expected(word, model[lang], longest):
                        sums[lang, piece] += n * part
            yield pd.DataFrame([(*k, v) for k, v in sums.items()], columns=["lang", "piece", "n"])

        found = words.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        counts: dict[str, dict[str, float]] = {lang: dict.fromkeys(pieces, 0.1) for lang in languages}
        for r in found.collect():
            counts[r["lang"]][r["piece"]] += r["n"]
        model = {lang: {k: v / total for k, v in c.items()} for lang, c in counts.items() for total in [sum(c.values())]}
    words.unpersist()
    return PieceModel(languages, {p: tuple(model[lang][p] for lang in languages) for p in pieces})


class TextScorer:
    """Language scores of whole texts; each distinct word is scored once."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def score(self, texts: list[str]) -> np.ndarray:
        """The log probability of each text in each language."""
        words = [t.lower().split() for t in texts]
        distinct = set().union(*words)
        new = [w for w in distinct if w not in self.rows]
        if len(self.rows) + len(new) > CACHED_WORDS:
            self.rows, new = {}, list(distinct)
        self.scores = np.concatenate([self.scores[: len(self.rows)], self.model.words(new)])
        self.rows.update(zip(new, range(len(self.rows), len(self.scores))))
        return np.array([self.scores[list(map(self.rows.__getitem__, w))].sum(axis=0) for w in words])


def _predict(scorer: TextScorer, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text, and its share of the text's probability."""
    model, texts = scorer.model, [t or "" for t in texts.to_pylist()]
    best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    readable = [i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))]
    for i, total in zip(readable, scorer.score([texts[i] for i in readable])):
        top = int(total.argmax())
        best[i] = model.languages[top]
        score[i] = 1 / np.exp(np.maximum(total - total[top], -700)).sum()
    return best, score


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    The score is the language's share of the text's probability, all languages
    being equally likely before.  A text that is null or has no letter, and any
    text if the model knows no language, is :data:`UNDETERMINED` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                best, score = _predict(scorer, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(best, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: PieceModel, least: float) -> DataFrame:
    """The documents whose language has a score of ``least`` or more, with all their columns.

    A model that knows no language rejects nothing.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                yield part.filter(pa.array(_predict(scorer, part.column("text"))[1] >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents that never train the model: those whose id has a CRC of 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out()), vocabulary())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
