"""Language-model scores from a probabilistic suffix tree.

The tree predicts the next word from up to :data:`DEPTH` words before it.  A
longer context is kept only if its next words diverge from those of its shorter
suffix by more than it costs to list them, and its counts are smoothed with that
suffix's distribution.

Where no context of words is kept, a small tree over classes of words (by their
last letters) predicts the next word's class.  Inside its class a word has its
discounted share of the training words; what the discount frees goes to words
never seen.

The class tree has a fixed largest size.  Phrases and contexts have none, so
they stay distributed: each block of documents asks for the counts of its own,
and for longer ones only if all their pairs of words stand in other blocks too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.blocks import Blocks
from roomledger.llm.dealt_blocks import DealtBlocks, Entries, distinct, hashes_of, unpack
from roomledger.llm.words import mix, split_words, windows

#: Classes of words, a power of two; class 0 is the end of a text.
CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
#: Words that a context may reach back.
DEPTH = 3
#: A context is kept if its divergence from its suffix (the G statistic) is over this.
DIVERGENCE = 2.0 * CLASSES
_DOCS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("trained", pa.bool_())])
#: Gains and shares are sent as whole numbers of this unit.
_UNIT = 2.0**-12
#: Phrases are told apart by 48 bits of their hash, words by all 64.
_PHRASE = ~np.uint64(0xFFFF)
_STATE_SHIFT = np.uint64(64 - CLASS_BITS * (DEPTH + 1))
#: The class of a word by its last two bytes.
_KINDS = (mix(np.arange(1 << 16)) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.int32)


class Tokens:
    """Lower-cased words of many texts, each text followed by its end."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, lower=True)
        last = words.raw[words.end - 1].astype(np.int64)
        before = np.where(words.end - words.start > 1, words.raw[np.maximum(words.end - 2, 0)], 0).astype(np.int64)
        size = words.counts + 1
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), size)
        self.place = np.arange(len(self.text), dtype=np.int32) - np.repeat((np.cumsum(size) - size).astype(np.int32), size)
        at = np.flatnonzero(self.place < np.repeat(words.counts.astype(np.int32), size))
        self.kinds = np.zeros(len(self.text), dtype=np.int32)
        self.kinds[at] = _KINDS[last | before << 8]
        self.keys = np.zeros(len(self.text), dtype=np.uint64)
        self.keys[at] = words.hashes() | np.uint64(1)  # an end has 0
        self.states = self.kinds.copy()  # the classes before each token, then its own
        for back in range(1, DEPTH + 1):
            self.states[back:] |= np.where(self.place[back:] >= back, self.kinds[:-back], 0) << CLASS_BITS * back


def grow_tree(counts: np.ndarray) -> np.ndarray:
    """Next-class probabilities after every context of :data:`DEPTH` classes.

    ``counts`` has an axis for each class of the context, oldest first, and one
    for the next class.  A context that isn't kept has its suffix's row.
    """
    total = counts.sum(axis=tuple(range(DEPTH)))
    tree = (total + 0.5) / (total.sum() + 0.5 * CLASSES)
    for length in range(1, DEPTH + 1):
        seen = counts.sum(axis=tuple(range(DEPTH - length)))
        suffix = np.broadcast_to(tree, seen.shape)
        size = seen.sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            divergence = 2 * np.where(seen > 0, seen * np.log(seen / size / suffix), 0).sum(axis=-1, keepdims=True)
        tree = np.where(divergence > DIVERGENCE, (seen + CLASSES * suffix) / (size + CLASSES), suffix)
    return tree


@dataclass
class LanguageModel:
    """The suffix tree, and the share of known and unknown words in each class."""

    tree: np.ndarray
    tokens: np.ndarray
    types: np.ndarray
    discount: np.ndarray

    @cached_property
    def log_tree(self) -> np.ndarray:
        return np.log10(self.tree).ravel()

    def log10(self, states: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log probability of each token, given the classes before it and its count in training."""
        return self.log_tree[states] + self.share(states & (CLASSES - 1), counts)

    def share(self, kind: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log probability of words inside their classes."""
        size, freed = np.maximum(self.tokens, 1)[kind], (self.discount * self.types)[kind]
        word = np.where(counts > 0, counts - self.discount[kind], np.where(freed > 0, freed, size)) / size
        return np.log10(np.where(kind == 0, 1.0, word))


def most_gain(size: np.ndarray, wider: np.ndarray) -> np.ndarray:
    """What a context that was seen ``size`` times can gain over its suffix, seen ``wider`` times.

    No next word is more likely after it than by the ratio of both.
    """
    size = np.maximum(size, 1)
    return size * np.log(np.maximum(wider, 1) / size)


class Phrases:
    """Training counts of each token with the 0 to ``longest`` words before it, in one block.

    A phrase is shared if it stands in other blocks too; then its count is the
    sum over all blocks.  The block itself knows the rest.  Phrases of more than
    two words are left out if no context that needs them can be worth its cost,
    which grows with the number of ``types``.
    """

    def __init__(self, table: pa.Table, longest: int, known: dict[str, list[np.ndarray]], types: int = 0):
        tokens = Tokens(pa.concat_arrays(table.column("text").chunks))
        self.text, self.states, self.place = tokens.text, tokens.states, tokens.place
        self.trained = table.column("trained").to_numpy()[self.text]
        self.worth = np.log(types + 1)
        self.at, self.keys, self.index, self.n, self.asked, self.shared = [], [], [], [], [], []
        answers = [*known.get("short", []), *known.get("long", [])]
        for back in range(longest + 1):
            at = self._needed(back)
            keys, found = distinct(windows(tokens.keys, back + 1)[at - back] & _PHRASE if back else mix(tokens.keys))
            index = np.zeros(len(self.text), dtype=np.int32)
            index[at] = found
            n = np.bincount(found, weights=self.trained[at], minlength=len(keys))
            asked = np.ones(len(keys), dtype=bool)
            if back > 1:  # a phrase can only be shared if all pairs of words in it are
                pairs = self.shared[1][self.index[1]]
                asked[found] = np.logical_and.reduce([pairs[at - i] for i in range(back)])
            shared = np.zeros(len(keys), dtype=bool)
            if back < len(answers):
                shared[asked] = answers[back] > 0
                n[shared] = answers[back][answers[back] > 0]
            for values, value in zip((self.at, self.keys, self.index, self.n, self.asked, self.shared), (at, keys, index, n, asked, shared)):
                values.append(value)

    def _needed(self, back: int) -> np.ndarray:
        """The tokens whose phrase with ``back`` words before them counts.

        This depends on nothing but the phrase's own shorter parts, so all blocks
        that have it agree.
        """
        at = np.flatnonzero(self.place >= back)
        if back < 2:
            return at
        least, pairs = self.worth * (1 - 1e-6), self.n[1][self.index[1]]
        end = at if back == 2 else at - 1
        # three words as a context: they were seen no more often than each pair in them
        size = np.minimum(np.minimum(pairs[end], pairs[end - 1]), pairs[end] / np.e)
        needed = most_gain(size, pairs[end]) > least
        if back == 2:
            needed |= most_gain(pairs[at - 1], self.n[0][self.index[0][at - 1]]) > least  # after two words
            needed |= pairs[at - 1] / np.e > least  # after the suffix of three
        return at[needed]

    def kinds(self) -> np.ndarray:
        """The class of each distinct word."""
        kind = np.zeros(len(self.keys[0]), dtype=np.int64)
        kind[self.index[0]] = self.states & (CLASSES - 1)
        return kind

    def questions(self, back: int) -> Entries:
        """How often this block has the phrases with ``back`` words before the last."""
        at = self.at[back]
        own = np.bincount(self.index[back][at], weights=self.trained[at], minlength=len(self.keys[back]))
        return self.keys[back][self.asked[back]], own[self.asked[back]].astype(np.int64)

    def contexts(self, fallback: np.ndarray, types: int) -> Iterator[tuple]:
        """For each length: tokens, the index of their contexts, and two sums for each context.

        The sums are what the context gains over its suffix, and its number of
        different next words.  ``fallback`` is the log probability of each token
        without a context of words.
        """
        worth = np.log(types + 1)
        for back in range(1, DEPTH + 1):
            at = self.at[back]
            if back > 1:
                size, wider = self.n[back - 1][self.index[back - 1][at - 1]], self.n[back - 2][self.index[back - 2][at - 1]]
                at = at[most_gain(size, wider) > worth]
            index, trained = self.index[back - 1][at - 1], self.trained[at]
            seen = np.maximum(self.n[back][self.index[back][at]], 1)
            longer = np.log(seen / np.maximum(self.n[back - 1][index], 1))
            if back == 1:
                shorter = fallback[at]
            else:
                shorter = np.log(np.maximum(self.n[back - 1][self.index[back - 1][at]], 1) / np.maximum(self.n[back - 2][self.index[back - 2][at - 1]], 1))
            parts = (trained * (longer - shorter - worth / seen), trained / seen)
            yield back, at, index, [np.bincount(index, weights=x, minlength=len(self.keys[back - 1])) for x in parts]

    def evidence(self, fallback: np.ndarray, types: int) -> Iterator[Entries]:
        """This block's part in the sums of all contexts that it has asked about."""
        for back, _, _, sums in self.contexts(fallback, types):
            asked, shared = self.asked[back - 1], self.shared[back - 1]
            for values in sums:
                whole = np.where(shared, np.rint(values / _UNIT), 0).astype(np.int64)[asked]
                yield self.keys[back - 1][asked], whole << 1 ^ whole >> 63  # small, whatever the sign

    def log10(self, fallback: np.ndarray, types: int, following: list[np.ndarray]) -> np.ndarray:
        """The log probability of each token after the longest context kept.

        ``following`` has the number of different next words of the contexts
        asked about, 0 if the context isn't kept.
        """
        chance = np.exp(fallback)
        for back, at, index, (gain, different) in self.contexts(fallback, types):
            different = np.where(gain > 0, np.rint(different), 0)
            shared = self.shared[back - 1]
            different[shared] = following[back - 1][shared[self.asked[back - 1]]]
            different = different[index]
            smoothed = (self.n[back][self.index[back][at]] + different * chance[at]) / np.maximum(self.n[back - 1][index] + different, 1)
            chance[at] = np.where(different > 0, smoothed, chance[at])
        return np.log10(chance)


def _sums(keys: list[np.ndarray], *columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each entry of all blocks: how many blocks have its key, and the sums of the columns over them."""
    found, index = distinct(np.concatenate(keys))
    return np.bincount(index)[index], [np.bincount(index, weights=np.concatenate(c))[index] for c in columns]


def _dealt_back(values: np.ndarray, keys: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values.astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])


def _shared_counts(name: str, *shift: int) -> Callable[[dict], list]:
    """Sums of the phrases of two lengths that several blocks have, 0 for the others; ``shift`` drops low bits of the counts."""

    def reply(asked: dict[str, list[list[np.ndarray]]]) -> list[list[np.ndarray]]:
        answers = []
        for column, low in zip((0, 2), shift):
            keys = [hashes_of(columns[column]) for columns in asked[name]]
            blocks, (n,) = _sums(keys, [columns[column + 1] >> low for columns in asked[name]])
            answers.append(_dealt_back(np.where(blocks > 1, n, 0), keys))
        return list(zip(*answers))

    return reply


def _kept_contexts(asked: dict[str, list[list[np.ndarray]]]) -> list[list[np.ndarray]]:
    """The number of different next words of each context that gains anything; 0 for the others."""
    answers = []
    for level, (name, column) in enumerate((("short", 0), ("short", 2), ("long", 0))):
        keys = [hashes_of(columns[column]) for columns in asked[name]]
        signed = lambda x: x >> 1 ^ -(x & 1)
        _, (gain, different) = _sums(keys, *([signed(columns[2 * level + i]) for columns in asked["evidence"]] for i in (0, 1)))
        answers.append(_dealt_back(np.where(gain > 0, np.rint(different * _UNIT), 0), keys))
    return list(zip(*answers))


def _class_sums(messages: Iterator) -> Iterator[tuple]:
    """For one part of the hash range: tokens, types, and types seen once and twice, for each class; and how often each class follows each context."""
    asked = [[unpack(x) for x in content] for _, (_, _, content) in messages]
    if asked:
        keys, index = distinct(np.concatenate([hashes_of(columns[0]) for columns in asked]))
        found = np.concatenate([columns[1] for columns in asked])
        n = np.bincount(index, weights=found >> CLASS_BITS)
        kind = np.zeros(len(keys), dtype=np.int64)
        kind[index] = found & (CLASSES - 1)
        states, index = distinct(np.concatenate([hashes_of(columns[4]) for columns in asked]))
        follows = np.bincount(index, weights=np.concatenate([columns[5] for columns in asked]))
        yield np.array([np.bincount(kind, weights=w, minlength=CLASSES) for w in (n, n > 0, n == 1, n == 2)]), (states >> _STATE_SHIFT).astype(np.int64), follows


def _first_questions(table: pa.Table, known: dict) -> list[Entries]:
    """Words, each with its class in the low bits of its count, pairs of words, and the classes that follow each other."""
    phrases = Phrases(table, 1, known)
    words, n = phrases.questions(0)
    states = np.bincount(phrases.states, weights=phrases.trained, minlength=CLASSES ** (DEPTH + 1)).astype(np.int64)
    seen = np.flatnonzero(states)
    return [(words, n << CLASS_BITS | phrases.kinds()), phrases.questions(1), (seen.astype(np.uint64) << _STATE_SHIFT, states[seen])]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document with a model of those where ``training`` is true.

    Returns ``doc_id`` (an integer), ``trained``, ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score``
    (by the suffix tree).  In both, all unknown words of a kind are one symbol.
    A null or empty text is its end alone.  Repeated rows count and are scored
    each time.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("trained"))
    blocks = DealtBlocks(Blocks(docs, "trained"), _DOCS)

    asked = blocks.ask("short", _first_questions)
    totals, follows = np.zeros((4, CLASSES)), np.zeros(CLASSES ** (DEPTH + 1))
    for part, states, n in asked.mapPartitions(_class_sums).collect():  # a table of fixed size, in parts
        totals += part
        follows[states] += n
    tokens, types, once, twice = totals
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.05, 0.95)
    model = LanguageModel(grow_tree(follows.reshape([CLASSES] * (DEPTH + 1))), tokens, types, discount)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    n, v = int(tokens.sum()), int(types.sum())

    short = blocks.answer("short", _shared_counts("short", CLASS_BITS, 0), asked)
    longer = blocks.ask("long", lambda table, known: [(p := Phrases(table, DEPTH, known, v)).questions(2), p.questions(3)], short)
    long = blocks.answer("long", _shared_counts("long", 0, 0), longer)

    def without_context(phrases: Phrases) -> np.ndarray:
        model = shared.value
        return (model.log_tree[phrases.states] + model.share(phrases.kinds(), phrases.n[0])[phrases.index[0]]) * np.log(10)

    def evidence(table: pa.Table, known: dict) -> list[Entries]:
        phrases = Phrases(table, DEPTH, known, v)
        return list(phrases.evidence(without_context(phrases), v))

    gathered = blocks.ask("evidence", evidence, short, long, hashes=False)
    kept = blocks.answer("kept", _kept_contexts, asked, longer, gathered)

    def score(_: int, table: pa.Table, known: dict) -> Iterator[tuple]:
        phrases, size = Phrases(table, DEPTH, known, v), table.num_rows
        c = phrases.n[0]
        per_text = lambda x: np.bincount(phrases.text, weights=x, minlength=size)
        base, tree = per_text(np.log10((c + 1) / (n + v + 1))[phrases.index[0]]), per_text(phrases.log10(without_context(phrases), v, known["kept"]))
        counts = (per_text(x).astype(np.int64).tolist() for x in (np.ones(len(phrases.text)), (c > 0)[phrases.index[0]]))
        yield from zip(table.column("doc_id").to_pylist(), table.column("trained").to_pylist(), *counts, [n] * size, base.tolist(), tree.tolist())

    schema = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.sparkSession.createDataFrame(blocks.tell(score, short, long, kept), schema, verifySchema=False)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that never train the model: those whose id has a CRC of 2 modulo 7."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out())
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
