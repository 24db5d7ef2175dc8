"""Removal of repeated passages by level-wise doubling.

A passage counts as repeated if a window of 20 words stands elsewhere too.
Short windows are looked at first: only where a window of 5 words repeats can
one of 10 words, and only where that repeats can one of 20.  Each level thus
extends what repeated at half its length, and the rest is never looked at again.

Below the last level one short window stands for each long one, the least by
hash that it contains.  Equal long windows contain the same one, so none is
missed, and a level compares a small part of all positions.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.blocks import KEYS, Blocks, answer, texts_of
from roomledger.llm.words import covered, inside, split_words, windows

WINDOW_WORDS = 20
FIRST_WORDS = 5
#: The first place in a block where a window stands.
PLACES = np.dtype([("key", "<u8"), ("doc", "<i8"), ("at", "<i8")])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span < width and len(values):
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class _Block:
    """The words of a block's documents in the order of their ids; a null id comes last."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.set_column(table.schema.get_field_index("doc_id"), "doc_id", table.column("doc_id").fill_null(np.iinfo(np.int64).max)).sort_by("doc_id")
        self.window = window
        words = split_words(texts_of(self.table))
        self.bounds, self.hashes = words.bounds, words.hashes()
        self.at = inside(self.bounds, window)

    def stand_ins(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, and for each long window the least one in it."""
        short = windows(self.hashes, size)
        return short, _least(short, self.window - size + 1)

    def candidates(self, size: int, repeated: np.ndarray) -> np.ndarray:
        """Long windows whose stand-in of ``size`` words repeats."""
        return self.at[np.isin(self.stand_ins(size)[1][self.at], repeated["key"])]

    def places(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=PLACES)
        text = np.searchsorted(self.bounds, at, side="right") - 1
        out["key"] = windows(self.hashes, self.window)[at]
        out["doc"] = self.table.column("doc_id").to_numpy()[text]
        out["at"] = at - self.bounds[text]
        return out


def _repeated(entries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Keys that came more than once, once for each block."""
    same = entries["key"][1:] == entries["key"][:-1]
    many = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    again = np.concatenate([[False], same & (block[1:] == block[:-1])])
    return np.flatnonzero(many & ~again)


def _first_of_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of places by key, document and position, and for each the first one with its key."""
    order = np.lexsort([entries["at"], entries["doc"], entries["key"]])
    begins = np.flatnonzero(np.diff(entries["key"][order], prepend=~entries["key"][order[:1]]))
    return order, order[np.repeat(begins, np.diff(begins, append=len(order)))]


def _later(entries: np.ndarray, _=None) -> np.ndarray:
    """Places whose window also stands at an earlier one."""
    order, first = _first_of_key(entries)
    later = (entries["doc"][order] != entries["doc"][first]) | (entries["at"][order] != entries["at"][first])
    return order[later]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, first: int = FIRST_WORDS) -> DataFrame:
    """Take out every word inside a window of ``window`` words that also starts earlier.

    Earlier means a smaller ``doc_id`` or an earlier start in the same document;
    documents of one id, such as repeated rows, are not earlier than each other.
    ``doc_id`` is an integer, and a null one comes last.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words left joined by single
    spaces (empty for a null or empty text).  ``window`` is ``first`` doubled
    some times.
    """
    blocks = Blocks(docs)
    known, size = None, first
    while size < window:

        def stand_ins(table: pa.Table, repeated: np.ndarray, size: int = size) -> np.ndarray:
            block = _Block(table, window)
            at = block.at if size == first else block.candidates(size // 2, repeated)
            short, least = block.stand_ins(size)
            chosen = np.zeros(len(short), dtype=bool)
            for i in range(window - size + 1):
                chosen[at + i] |= short[at + i] == least[at]
            keys, count = np.unique(short[chosen], return_counts=True)
            return np.repeat(keys, np.minimum(count, 2)).astype(KEYS)

        known = answer(blocks.ask(stand_ins, known), KEYS, _repeated)
        size *= 2

    def first_places(table: pa.Table, repeated: np.ndarray) -> np.ndarray:
        block = _Block(table, window)
        places = block.places(block.at if window == first else block.candidates(window // 2, repeated))
        return places[np.unique(_first_of_key(places)[1])]

    copies = answer(blocks.ask(first_places, known), PLACES, _later)

    def cut(_: int, table: pa.Table, elsewhere: np.ndarray) -> pa.Table:
        block = _Block(table, window)
        places = block.places(block.at)
        gone = np.isin(places["key"], elsewhere["key"])
        gone[_later(places)] = True
        removed = covered(block.at[gone], window, len(block.hashes))
        texts, counts = [], []
        for text, a, b in zip(texts_of(block.table).to_pylist(), block.bounds, block.bounds[1:]):
            words = (text or "").encode().split()
            texts.append(b" ".join(compress(words, ~removed[a:b])).decode())
            counts.append(int(removed[a:b].sum()))
        ids = block.table.column("doc_id").to_numpy()
        return pa.table(
            [pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(np.diff(block.bounds)), pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )

    return blocks.tell(cut, copies, PLACES, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses, with a hash of what is left."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
