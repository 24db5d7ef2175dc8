"""Quality rules: boosted trees over document statistics.

Each document is reduced to counts (words, symbols, repeated lines and
phrases, ...).  Plain rules reject fragments and texts that repeat
themselves; gradient-boosted trees trained on labelled documents judge the
rest.  The trees are flattened into arrays, so a batch of documents descends
them together, and chosen features are monotone: more symbols or more
repetition can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import covered, ngrams, per_text, slices, split_words

#: At most so many labelled documents train the trees.
TRAIN_ROWS = 20_000
PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_punctuation", "n_bare")
#: Features of a document with the direction its score may move as they grow (0: either).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "words_per_line": 0,
    "upper_share": 0,
    "digit_share": 0,
    "punctuation_per_word": 0,
    "bare_word_share": -1,
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The :data:`COUNTS` of each text; all are 0 for a null or empty one."""
    words = split_words(texts)
    raw, ends, owner = words.raw, words.texts, words.owner()
    in_text = lambda flags: per_text(flags, ends)
    grams, at = ngrams(words.hashes(), words.bounds, PHRASE_WORDS)
    grams = grams + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # windows meet within their text only
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(grams), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(raw) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    first_bytes = (raw & 0xC0) != 0x80
    size = words.end - words.start
    bare = (size == 1) & _SYMBOLS[raw[words.start]]
    duplicates, lines = [], []
    for text in texts.to_pylist():
        full = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        lines.append(len(full))
        duplicates.append(len(full) - len(set(full)))
    return {
        "n_words": words.counts,
        "word_chars": in_text(first_bytes & (np.cumsum(inside[:-1], dtype=np.int8) > 0)),
        "n_symbols": in_text(_SYMBOLS[raw]),
        "n_dup_lines": np.array(duplicates, dtype=np.int64),
        "n_repeat_words": per_text(covered(at[twice], PHRASE_WORDS, len(size)), words.bounds),
        "n_lines": np.array(lines, dtype=np.int64),
        "n_upper": in_text((raw >= 65) & (raw <= 90)),
        "n_digits": in_text((raw >= 48) & (raw <= 57)),
        "n_punctuation": in_text(_PUNCTUATION[raw]),
        "n_bare": per_text(bare, words.bounds),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The :data:`FEATURES`, one row per document."""
    c = {k: np.asarray(v, dtype=np.float64) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_words"] / lines,
            c["n_upper"] / chars,
            c["n_digits"] / chars,
            c["n_punctuation"] / words,
            c["n_bare"] / words,
        ]
    )


@dataclass
class Trees:
    """Boosted trees as flat node arrays; ``feature`` is -1 in a leaf, whose ``value`` counts."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            while (inner := self.feature[node] >= 0).any():
                low = x[rows, np.maximum(self.feature[node], 0)] <= self.threshold[node]
                node = np.where(inner, np.where(low, self.left[node], self.right[node]), node)
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def train_trees(
    x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 5.0
) -> Trees:
    """Fit logistic boosted trees on binned features.

    ``direction`` holds -1, 0 or 1 for each feature.  A split on a directed
    feature is only taken if its children's values are in that order, and
    their midpoint bounds everything below, so the whole model is monotone.
    """
    if not len(y):
        return Trees(0.0, *(np.zeros(0, dtype=t) for t in (int, int, float, int, int, float)))
    mean = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) for f in x.T]
    binned = np.column_stack([np.searchsorted(c, f) for c, f in zip(cuts, x.T)])
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots, score = [], np.full(len(y), base)

    def grow(rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
        weight = lambda g, h: np.clip(-g / (h + 1), low, high)
        gain = lambda g, h, w: -(g * w + (h + 1) * w * w / 2)
        g, h = grad[rows].sum(), hess[rows].sum()
        me, best = len(nodes), (1e-6, None)
        nodes.append([-1, 0.0, me, me, rate * float(weight(g, h))])
        for f in range(x.shape[1]) if level else ():
            if not len(cuts[f]):
                continue
            size = len(cuts[f]) + 1
            gl, hl = (np.cumsum(np.bincount(binned[rows, f], weights=v[rows], minlength=size))[:-1] for v in (grad, hess))
            wl, wr = weight(gl, hl), weight(g - gl, h - hl)
            gains = gain(gl, hl, wl) + gain(g - gl, h - hl, wr) - gain(g, h, weight(g, h))
            gains[(hl < least / 4) | (h - hl < least / 4) | (direction[f] * (wr - wl) < 0)] = -1
            if gains[k := int(gains.argmax())] > best[0]:
                best = (gains[k], (f, k, float(wl[k] + wr[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            to_left = binned[rows, f] <= k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(direction[f])]
            left = grow(rows[to_left], grad, hess, level - 1, *bounds[0])
            right = grow(rows[~to_left], grad, hess, level - 1, *bounds[1])
            nodes[me] = [f, float(cuts[f][k]), left, right, 0.0]
        return me

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), depth, -np.inf, np.inf))
        tree = [np.array(c) for c in zip(*nodes[first:])]
        one = Trees(0.0, np.array([0]), tree[0], tree[1], tree[2] - first, tree[3] - first, tree[4])
        p = np.clip(one.probability(x), 1e-12, 1 - 1e-12)
        score += np.log(p / (1 - p))
    return Trees(base, np.array(roots), *(np.array(c) for c in zip(*nodes)))


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and :data:`COUNTS`.  Other columns are not read."""
    kind = docs.schema[id_col].dataType.simpleString()
    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = text_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], names=["id", *COUNTS])

    return frame.mapInArrow(count, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("id", id_col)


def train_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Trees:
    """Fit the trees on at most ``train_rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Rows without
    either are ignored; a document labelled both ways counts as its mean.
    Without labelled documents every text gets a score of 0.5, which keeps it.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(train_rows)
    )
    # the chosen ids are bounded by train_rows, so they may be broadcast
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = document_counts(picked).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", *COUNTS).toPandas()
    x = features({c: rows[c].to_numpy() for c in COUNTS})
    return train_trees(x, rows["label"].to_numpy(dtype=float), np.array(list(FEATURES.values())))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Counts, rule verdict, tree score and final verdict of every document.

    Null and empty texts have no words and fail the rules.  Repeated rows give
    repeated results, and a null id is returned as it is.
    """
    counted = document_counts(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees.probability(x))], names=[*batch.schema.names, "quality_score"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counted.schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        counted.mapInArrow(judge, f"{kinds}, quality_score double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= 0.5))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with trees trained on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trees = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return score_quality(docs, trees).select(*first, "quality_score")
