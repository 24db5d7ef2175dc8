"""Sequence packing: tokenized documents share fixed-length training sequences.

Documents are tokenized once.  Those longer than a sequence are cut; all
pieces are then placed by the sum-of-squares rule: a piece goes where the
squared numbers of open sequences per residual gap sum to the least.  That
keeps the gaps varied, so later pieces find one that they fill exactly.  A new
sequence is begun only for a piece that fits into no open one.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import slices

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Documents are dealt by hash into groups of about this many, and each group fills its own sequences.
GROUP_DOCS = 10_000
#: A task remembers the ids of at least so many units, and of twice as many at most (about 50 MB).
CACHED_UNITS = 100_000
#: Bytes of text encoded at once.
SLICE_BYTES = 1 << 20
_NO_GAP = np.iinfo(np.int64).max

# The white space of Unicode, at which the byte-level tokenizer always splits.
_SPACE = re.escape("".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))
# Letters and digits; other characters up to the next of those, unless one is an apostrophe, which may begin a
# token with the letters behind it; and white space, the last of which belongs to what follows.
_UNIT = re.compile(rf" ?[^\W_]+| ?(?:[^\w{_SPACE}']|_)+(?![^\w{_SPACE}]|_)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Byte-level tokenizers name each byte by a printable character: itself, or else one of those from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_NAMES = "".join(chr(b if b in _PRINTABLE else 256 + _HIDDEN.index(b)) for b in range(256))


class Encoder:
    """Token ids of texts, remembering the ids of each unit.

    A byte-level tokenizer never joins characters across the start of a unit, so a
    text's ids are those of its units in turn.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # units go from here if they aren't met again

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        units = [_UNIT.findall(t) for t in texts]
        distinct = set().union(*units)
        if len(self.known) > CACHED_UNITS:
            self.before, self.known = self.known, {}
        new = distinct.difference(self.known)
        again = new.intersection(self.before)
        self.known.update((u, self.before[u]) for u in again)
        new -= again
        words = [u for u in new if u.lstrip(" ").isalpha()]  # never split before they are encoded
        self.known.update((w, self._word_ids(w)) for w in words)
        others = list(new.difference(words))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((u, array("I", f.ids).tobytes()) for u, f in zip(others, found))
        return [b"".join(map(self.known.__getitem__, u)) for u in units]

    def _word_ids(self, word: str) -> bytes:
        characters = codecs.charmap_decode(word.encode(), "strict", _BYTE_NAMES)[0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(characters)]).tobytes()


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Read a tokenizer's definition; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenize(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Each
    document ends with ``end_id``; a null or empty text is that token alone.
    In a longer document every piece is full except perhaps the first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)  # its memory is free for others once the task ends
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                rows, piece, start, ids = [], [], [], []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for row, tokens in enumerate(encoder.encode(texts)):
                    tokens += end
                    first = len(tokens) % (4 * capacity) or 4 * capacity
                    cuts = [0, *range(first, len(tokens) + 1, 4 * capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(k)
                        start.append(a // 4)
                        ids.append(tokens[a:b])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences with room left, counted by their residual gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.begun = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        counts, capacity = self.counts, self.capacity
        # how much the sum of squares changes if the piece goes into each gap that holds it
        change = 2 * (counts[: capacity - size + 1] - counts[size:]) + 2
        change[0] = 1 - 2 * counts[size]  # a full sequence isn't counted any more
        change[counts[size:] == 0] = _NO_GAP
        left = int(change.argmin())
        if change[left] == _NO_GAP:  # a new sequence only where no open one has room
            left, sequence = capacity - size, self.begun
            self.begun += 1
        else:
            sequence = self.open[left + size].pop()
            counts[left + size] -= 1
        if left:
            self.open[left].append(sequence)
            counts[left] += 1
        return sequence, (capacity - left) - size


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    all its other columns are kept, but a ``sequence_id`` or ``offset`` that it
    has already is replaced.  Each of the ``groups`` is packed longest piece
    first, in a stream, so memory holds the open sequences only.
    """
    pieces = pieces.drop("sequence_id", "offset")

    @F.pandas_udf("sequence_id long, offset long")
    def fill(lengths: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(capacity)
        first = TaskContext.get().partitionId() << 33
        for batch in lengths:
            placed = np.array([sequences.place(n) for n in batch.tolist()], dtype=np.int64).reshape(-1, 2)
            yield pd.DataFrame({"sequence_id": placed[:, 0] + first, "offset": placed[:, 1]})

    in_order = pieces.repartition(groups, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    # the lengths alone go to Python; a place depends on those before it, so it must be found just once
    placed = in_order.withColumn("_place", fill.asNondeterministic()("length"))
    return placed.select(*(F.col(f"`{c}`") for c in pieces.columns), "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, definition: str, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Tokenize and pack documents; the result also has the pieces' ``ids``."""
    return pack(tokenize(docs, definition), max(1, ceil(docs.count() / group_docs)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize(docs, tokenizer_definition()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, max(1, ceil(docs.count() / GROUP_DOCS)))
