"""Benchmark decontamination: find test items inside training documents.

Every word n-gram of the test items is a seed.  A document that holds a seed is
aligned with its item around that place (Smith-Waterman over words), so copies
are found although words were edited, added or left out.  Common n-grams count
too, as an edited copy may have no others left; places with too few of the
item's words to be a copy are not aligned.  Case and punctuation make no
difference.

The documents are never shuffled.  Test items are broadcast in blocks of a
fixed number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import Words, ngrams, slices, split_words

SEED_WORDS = 4
#: Items with fewer words are too short to tell a copy from chance.
MIN_ITEM_WORDS = 8
#: Share of the best possible alignment score from which a passage counts as a copy.
MIN_SCORE = 0.6
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two word sequences, and where it ends in ``passage``."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        diagonal = np.concatenate([[0], row[:-1] + np.where(passage == word, MATCH, MISMATCH)])
        row = np.maximum(np.maximum(diagonal, row + GAP), 0)
        row = np.maximum.accumulate(row + steps) - steps  # gaps in the item, however long
        if row[top := int(row.argmax())] > best:
            best, end = int(row[top]), top
    return best, end


@dataclass
class Items:
    """Test items as word hashes, with their n-grams sorted by hash."""

    ids: list
    words: list[np.ndarray]
    keys: np.ndarray
    item: np.ndarray
    at: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 22, dtype=bool)  # tells most other n-grams from these
        self.maybe[self.keys >> np.uint64(42)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` and entries here that are equal."""
        some = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        low, high = (np.searchsorted(self.keys, grams[some], side=s) for s in ("left", "right"))
        count = high - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(some, count), entry


def folded_words(texts: pa.Array) -> Words:
    """Words without case, in any script; bytes that are not UTF-8 stay as they are."""
    fold = lambda raw: raw.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
    return split_words(pa.array([fold(raw or b"") for raw in texts.cast(pa.binary()).to_pylist()], pa.binary()), alphanumeric=True)


def read_items(rows: list) -> Items:
    """Index items given as ``(item_id, text)``; those under :data:`MIN_ITEM_WORDS` are left out."""
    words = folded_words(pa.array([r[1] for r in rows], pa.string()))
    hashes = words.hashes()
    each = [hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
    full = [i for i, w in enumerate(each) if len(w) >= MIN_ITEM_WORDS]
    grams = [ngrams(each[i], np.array([0, len(each[i])]), SEED_WORDS) for i in full]
    keys = np.concatenate([g for g, _ in grams] or [np.zeros(0, np.uint64)])
    order = np.argsort(keys, kind="stable")
    item = np.repeat(np.arange(len(full)), [len(g) for g, _ in grams])
    at = np.concatenate([a for _, a in grams] or [np.zeros(0, np.int64)])
    return Items([rows[i][0] for i in full], [each[i] for i in full], keys[order], item[order], at[order])


def _document_words(texts: pa.Array) -> tuple:
    words = folded_words(texts)
    hashes = words.hashes()
    return hashes, words.bounds, *ngrams(hashes, words.bounds, SEED_WORDS)


def _copies(items: Items, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
    """Text, item, score and word range of each passage that is a copy."""
    hashes, bounds, grams, at = _document_words(texts)
    hit, entry = items.hits(grams)
    text = np.searchsorted(bounds, at[hit], side="right") - 1
    ranges: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for t, i, begin in sorted(set(zip(text.tolist(), items.item[entry].tolist(), (at[hit] - items.at[entry]).tolist()))):
        slack = len(items.words[i]) // 2
        first, last = max(begin - slack, int(bounds[t])), min(begin + 3 * slack + 1, int(bounds[t + 1]))
        known = ranges[t, i]
        if known and first <= known[-1][1]:
            known[-1] = (known[-1][0], max(last, known[-1][1]))
        else:
            known.append((first, last))
    for (t, i), places in ranges.items():
        words = items.words[i]
        for first, last in places:
            passage, least = hashes[first:last], MIN_SCORE * MATCH * len(words)
            if MATCH * np.isin(passage, words).sum() < least:
                continue  # no alignment can score more than its equal words
            score, end = align(words, passage)
            if score >= least:
                begin = end - align(words[::-1], passage[:end][::-1])[1]
                yield t, i, score / (MATCH * len(words)), first + begin - int(bounds[t]), first + end - int(bounds[t])


def _in_blocks(items: DataFrame) -> Iterator[Items]:
    """Index the items in blocks of about :data:`BLOCK_ITEMS`."""
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    for k in range(blocks):
        yield read_items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").where("text is not null").collect())


def find_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of documents that copy a test item.

    Returns ``doc_id``, ``item_id``, ``score`` (1: word for word) and the
    range of words ``first_word`` to ``end_word`` (not included), counting runs
    of letters and digits.  Null and empty texts and items match nothing,
    repeated rows give repeated results, and other columns are ignored.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType

    def search(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    found = list(zip(*_copies(shared.value, part.column("text")))) or [()] * 5
                    kinds = (pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(found[0], pa.int64())), pa.array([shared.value.ids[i] for i in found[1]], pa.int64()), *map(pa.array, found[2:], kinds)],
                        names=["doc_id", "item_id", "score", "first_word", "end_word"],
                    )

        return docs.select("doc_id", "text").mapInArrow(match, f"doc_id {doc_kind}, item_id long, score double, first_word long, end_word long")

    return reduce(DataFrame.unionByName, map(search, _in_blocks(benchmark))).withColumn("item_id", F.col("item_id").cast(item_kind))


def without_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that copy no test item, with all their columns."""

    def clean(docs: DataFrame, items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    kept = np.ones(part.num_rows, dtype=bool)
                    kept[[c[0] for c in _copies(shared.value, part.column("text"))]] = False
                    yield part.filter(pa.array(kept))

        return docs.mapInArrow(keep, docs.schema)

    return reduce(clean, _in_blocks(benchmark), docs)


def contaminated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that copies a test item."""
    read: Callable[[str], DataFrame] = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return find_copies(read("documents"), read("benchmark"))
