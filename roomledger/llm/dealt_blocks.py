"""Counts of many hashes, asked for by blocks of documents.

Texts are dealt into blocks once; the shuffle keeps them, and every later
question reads them there.  A block sends its distinct hashes in order, so only
the gaps between them are stored, and the answers come back in the same order
and need no hashes at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD

from roomledger.llm.blocks import Blocks

#: Whole numbers about distinct hashes: the sorted hashes, and a number for each.
Entries = tuple[np.ndarray, np.ndarray]
#: A task deals out its texts once it holds so many characters.
DEALT_CHARS = 32 << 20


def _place(key: int) -> int:
    """One function for all shuffles, so that Spark knows what already lies together."""
    return key


def pack(numbers: np.ndarray) -> tuple[int, list[bytes]]:
    """Compress 64-bit numbers, the bytes of each rank by themselves; high ones are mostly zero and left out."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers), [pa.compress(plane, codec="zstd", asbytes=True) if plane.any() else b"" for plane in planes]


def unpack(packed: tuple[int, list[bytes]]) -> np.ndarray:
    size, planes = packed
    out = np.zeros((size, 8), dtype=np.uint8)
    for i, plane in enumerate(planes):
        if plane:
            out[:, i] = np.frombuffer(pa.decompress(plane, decompressed_size=size, codec="zstd"), dtype=np.uint8)
    return out.view(np.int64).ravel()


def sort_order(keys: np.ndarray) -> np.ndarray:
    """What ``argsort`` returns, several times as fast: numbers that carry their index are sorted instead."""
    bits = np.uint64(len(keys).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    found = keys[order]
    falls = np.flatnonzero(found[1:] < found[:-1])
    if len(falls):  # different keys that begin alike
        alike = np.flatnonzero(np.isin(found & ~low, found[falls] & ~low))
        order[alike] = order[alike][np.argsort(found[alike], kind="stable")]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the index of each key among them."""
    order = sort_order(keys)
    found = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    index = np.empty(len(keys), dtype=np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - 1
    return found[new], index


class DealtBlocks:
    """The blocks of :class:`Blocks`, each in a partition of its own; ``schema`` is that of their documents."""

    def __init__(self, blocks: Blocks, schema: pa.Schema):
        self.count = blocks.count
        # the hash range of each part begins here
        self.edges = np.array([i * 2**64 // self.count for i in range(self.count)], dtype=np.uint64)

        def deal(rows: Iterator) -> Iterator[tuple]:
            held, size = defaultdict(list), 0
            for block, *row in rows:
                held[block].append(row)
                size += len(row[1] or "")
                if size > DEALT_CHARS:
                    yield from written(held)
                    held, size = defaultdict(list), 0
            yield from written(held)

        def written(held: dict[int, list]) -> Iterator[tuple]:
            for block, rows in held.items():
                yield block, ("docs", 0, _written(pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)))

        self.texts = self._deal(blocks.docs.rdd.mapPartitions(deal))

    def _deal(self, messages: RDD) -> RDD:
        return messages.partitionBy(self.count, _place)

    def tell(self, use: Callable[[int, pa.Table, dict[str, list[np.ndarray]]], Iterator], *answers: RDD) -> RDD:
        """Give each block its documents and the answers to it, by their names; ``use`` makes the result."""

        def each(messages: Iterator) -> Iterator:
            block, got = _by_name(messages)
            if "docs" in got:
                table = pa.concat_tables([pa.ipc.open_stream(x).read_all() for _, x in got.pop("docs")])
                known = {name: [np.concatenate([unpack(x) for x in column]) for column in zip(*(x for _, x in parts))] for name, parts in got.items()}
                yield from use(block, table, known)

        return _together(self.texts, *answers).mapPartitions(each)

    def ask(self, name: str, find: Callable[[pa.Table, dict[str, list[np.ndarray]]], list[Entries]], *answers: RDD, hashes: bool = True) -> RDD:
        """Send what each block finds to the parts of the hash range.

        Without ``hashes`` only the numbers are sent, for those who know the
        hashes from an earlier question.
        """
        edges = self.edges

        def send(block: int, table: pa.Table, known: dict) -> Iterator:
            found = [(keys, numbers, [*np.searchsorted(keys, edges), len(keys)]) for keys, numbers in find(table, known)]
            for part in range(len(edges)):
                message = []
                for keys, numbers, cuts in found:
                    a, b = cuts[part : part + 2]
                    if hashes:
                        message.append(pack(np.diff(keys[a:b], prepend=np.uint64(0))))
                    message.append(pack(numbers[a:b]))
                yield part, (name, block, message)

        return self._deal(self.tell(send, *answers))

    def answer(self, name: str, reply: Callable[[dict[str, list[list[np.ndarray]]]], list[list[np.ndarray]]], *asked: RDD) -> RDD:
        """Answer the questions about each part of the hash range.

        ``reply`` gets what was asked, by name: for each block, in one order, its
        columns.  It returns as many lists of columns.
        """

        def merge(messages: Iterator) -> Iterator:
            part, got = _by_name(messages)
            if got:
                blocks = [block for block, _ in next(iter(got.values()))]
                columns = {k: [[unpack(x) for x in message] for _, message in v] for k, v in got.items()}
                for block, answers in zip(blocks, reply(columns)):
                    yield block, (name, part, [pack(x) for x in answers])

        return self._deal(_together(*asked).mapPartitions(merge))


def hashes_of(gaps: np.ndarray) -> np.ndarray:
    """The sorted hashes of which a question has the gaps."""
    return np.cumsum(gaps.view(np.uint64), dtype=np.uint64)


def _written(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _together(first: RDD, *others: RDD) -> RDD:
    """All messages to the same receivers; nothing is shuffled again."""
    for other in others:
        first = first.union(other)
    return first


def _by_name(messages: Iterator) -> tuple[int, dict[str, list[tuple]]]:
    """The receiver, and what it got by name: pairs of sender and content in order of the senders."""
    receiver, found = -1, {}
    for receiver, (name, sender, content) in messages:
        found.setdefault(name, []).append((sender, content))
    return receiver, {name: sorted(x, key=lambda m: m[0]) for name, x in found.items()}
