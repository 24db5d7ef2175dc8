"""Questions about hashes that many documents share.

Documents are dealt by hash into blocks of a few megabytes.  A block sends each
of its distinct hashes once, packed into arrays, to the task that holds that
part of the hash range.  The answers come back the same way.  So a phrase that
stands in a third of all documents costs one entry for each block, and no task
gathers its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
KEYS = np.dtype([("key", "<u8")])
_PACKED = "part int, block int, entries binary"


class Blocks:
    """Documents in blocks, with ``doc_id``, ``text`` and the named columns."""

    def __init__(self, docs: DataFrame, *columns: str, block_bytes: int = BLOCK_BYTES):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = max(1, ceil(size / block_bytes))
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int").alias("block")
        self.docs = docs.select(block, F.col("doc_id").cast("long").alias("doc_id"), "text", *columns)

    def ask(self, entries: Callable[[pa.Table, np.ndarray], np.ndarray], answers: DataFrame | None = None, kind: np.dtype = KEYS) -> DataFrame:
        """Send the entries that each block finds to the part of the hash range that they are in.

        ``entries`` gets a block and the answers (of ``kind``) to an earlier
        question, and returns a structured array with 64-bit hashes as ``key``.
        """
        parts = self.count

        def send(block: int, table: pa.Table, known: np.ndarray) -> pa.Table:
            found = entries(table, known)
            part = (found["key"] >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            found, part = found[order], part[order]
            cuts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            packed = [found[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(found)])]
            return _packed(part[cuts].astype(np.int32), np.full(len(cuts), block, np.int32), packed)

        return self.tell(send, answers, kind, _PACKED)

    def tell(self, use: Callable[[int, pa.Table, np.ndarray], pa.Table], answers: DataFrame | None, kind: np.dtype, schema: str) -> DataFrame:
        """Give each block its answers (of ``kind``); ``use`` makes the result."""
        of = lambda table: table.column("block")[0].as_py()
        if answers is None:
            return self.docs.groupBy("block").applyInArrow(lambda table: use(of(table), table, np.zeros(0, kind)), schema)

        both = lambda table, replies: use(of(table), table, unpack(replies, kind))
        return self.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def answer(asked: DataFrame, kind: np.dtype, reply: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer the questions about each part of the hash range.

    ``reply`` gets all entries of a part sorted by key, and the block of each.
    It returns those to send back, as indexes into the entries.
    """

    def merge(table: pa.Table) -> pa.Table:
        entries = unpack(table, kind)
        size = np.array([len(x) // kind.itemsize for x in table.column("entries").to_pylist()])
        block = np.repeat(table.column("block").to_numpy(), size)
        order = np.argsort(entries["key"], kind="stable")
        entries, block = entries[order], block[order]
        back = reply(entries, block)
        back = back[np.argsort(block[back], kind="stable")]
        to = block[back]
        cuts = np.flatnonzero(np.diff(to, prepend=-1))
        packed = [entries[back[a:b]].tobytes() for a, b in zip(cuts, [*cuts[1:], len(back)])]
        return _packed(np.zeros(len(cuts), np.int32), to[cuts].astype(np.int32), packed)

    return asked.groupBy("part").applyInArrow(merge, _PACKED)


def texts_of(table: pa.Table) -> pa.Array:
    """The texts of a block as one array."""
    return pa.concat_arrays(table.column("text").chunks) if table.num_rows else pa.array([], pa.string())


def unpack(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("entries").to_pylist()), dtype=kind)


def _packed(part: np.ndarray, block: np.ndarray, entries: list[bytes]) -> pa.Table:
    return pa.table([pa.array(part, pa.int32()), pa.array(block, pa.int32()), pa.array(entries, pa.binary())], names=["part", "block", "entries"])
