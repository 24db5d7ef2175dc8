"""How the sources of a corpus differ in their words.

Each partition folds whole documents into stripes: for every term of a language,
the number of its documents and its occurrences in each source.  A partition sends
a term once, however often it occurs, so frequent words need no task of their own.
Stripes of one term are merged, and each merged stripe gives its part of every
divergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.words import Words, slices, split_words
from roomledger.session import shared_dir

#: A term counts if it stands in so many documents of its language.
LEAST_DOCS = 30
#: Added to every count, so that a source may lack a term.
PRIOR = 5
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
TOP_TERMS = 50

FOLD_BYTES = 16 << 20
#: A task passes its stripes on once they have so many entries.
HELD_ENTRIES = 4_000_000
_CELLS = 4_000_000
_STRIPES = "lang string, term string, docs long, sources array<string>, counts array<long>"


def term_column(words: Words) -> pa.Array:
    """The words as an Arrow column."""
    size = words.end - words.start
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(words.start - ends[:-1], size) + np.arange(ends[-1])
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(words.raw[at])])


def count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Entries of (lang, term, source) with their occurrences ``n`` and ``docs``, the documents that hold them."""
    words = split_words(docs.column("text"), lower=True, letters=True)
    terms, langs, sources = (c.dictionary_encode() for c in (term_column(words), docs.column("lang"), docs.column("source")))
    kinds = max(len(terms.dictionary), 1)
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    # once for each document and term, then for each group and term
    found, n = np.unique(words.owner() * kinds + terms.indices.to_numpy(), return_counts=True)
    entries, index = np.unique(group[found // kinds] * kinds + found % kinds, return_inverse=True)
    of, term = np.divmod(entries, kinds)
    return pa.table(
        {
            "lang": langs.dictionary.take(pa.array(of // max(len(sources.dictionary), 1))),
            "term": terms.dictionary.take(pa.array(term)).cast(pa.string()),
            "source": sources.dictionary.take(pa.array(of % max(len(sources.dictionary), 1))),
            "n": np.bincount(index, weights=n, minlength=len(entries)).astype(np.int64),
            "docs": np.bincount(index, minlength=len(entries)).astype(np.int64),
        }
    )


def fold(tables: list[pa.Table]) -> pa.Table:
    """Add up equal entries; the result is sorted by language and term."""
    sums = pa.concat_tables(tables).group_by(["lang", "term", "source"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns(["lang", "term", "source", "n", "docs"]).sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()


def _begins(entries: pa.Table) -> np.ndarray:
    """Where each term's entries begin in a sorted table."""
    if not len(entries):
        return np.zeros(0, dtype=np.int64)
    new = pc.or_(*(pc.not_equal(entries[c].slice(1), entries[c].slice(0, len(entries) - 1)) for c in ("lang", "term")))
    return np.concatenate([[0], np.flatnonzero(new.to_numpy()) + 1])


def stripes(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each term of a sorted table of entries."""
    begins = _begins(entries)
    if not len(begins):
        return
    ends = pa.array(np.append(begins, len(entries)), pa.int32())
    whole = lambda name: entries[name].combine_chunks() if entries[name].num_chunks != 1 else entries[name].chunk(0)
    columns = {
        "lang": whole("lang").take(pa.array(begins)),
        "term": whole("term").take(pa.array(begins)),
        "docs": pa.array(np.add.reduceat(entries["docs"].to_numpy(), begins)),
        "sources": pa.ListArray.from_arrays(ends, whole("source")),
        "counts": pa.ListArray.from_arrays(ends, whole("n")),
    }
    yield from pa.table(columns).to_batches(max_chunksize=20_000)


def entries_of(rows: pa.RecordBatch) -> pa.Table:
    """The entries of stripes; a term's documents stand in its first one."""
    size = pc.list_value_length(rows.column("sources")).to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    first = np.diff(row, prepend=-1) > 0
    return pa.table(
        {
            "lang": rows.column("lang").take(pa.array(row)),
            "term": rows.column("term").take(pa.array(row)),
            "source": rows.column("sources").flatten(),
            "n": rows.column("counts").flatten(),
            "docs": np.where(first, rows.column("docs").to_numpy()[row], 0),
        }
    )


def term_stripes(docs: DataFrame) -> DataFrame:
    """Document frequency and counts by source of every term in each language.

    ``docs`` has ``text``, ``lang`` and ``source``, read as empty where null.  A term
    is a run of letters and characters beyond ASCII, with A-Z in lower case.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for part in slices(batch, limit=FOLD_BYTES):
                held.append(count_terms(part))
                if sum(map(len, held)) > HELD_ENTRIES:
                    held = [fold(held)]
                if len(held[0]) > HELD_ENTRIES // 2:
                    yield from stripes(fold(held))
                    held = []
        if held:
            yield from stripes(fold(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(entries_of(batch))
            if sum(map(len, held)) > HELD_ENTRIES:
                table = fold(held)
                last = int(_begins(table)[-1])  # the next batch may go on with the last term
                yield from stripes(table.slice(0, last))
                held = [table.slice(last)]
        if held:
            yield from stripes(fold(held))

    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return filled.mapInArrow(gather, _STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, _STRIPES)


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 plus the whole part of UNIT * (count + PRIOR) / (total + PRIOR * terms), exactly."""
    left, size = counts + PRIOR, total + PRIOR * terms
    out = np.zeros(np.broadcast(left, size).shape, dtype=np.int64)
    for _ in range(3):  # long division, three digits at a time
        digits, left = np.divmod(left * 1000, size)
        out = out * 1000 + digits
    return out + 1


@dataclass
class Language:
    """The sources of one language, in order, with their occurrences of kept terms."""

    sources: list[str]
    totals: np.ndarray
    terms: int


def _languages(groups: DataFrame, kept: DataFrame) -> dict[str, Language]:
    """One entry for each language and source; the result has a row for each pair of those."""
    entry = F.explode(F.arrays_zip("sources", "counts")).alias("e")
    sums = kept.select("lang", entry).groupBy("lang", F.col("e.sources").alias("source")).agg(F.sum("e.counts").alias("n"))
    terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    found: dict[str, list] = {}
    for r in groups.join(sums, ["lang", "source"], "left").collect():
        found.setdefault(r["lang"], []).append((r["source"], r["n"] or 0))
    return {
        lang: Language([s for s, _ in sorted(rows)], np.array([n for _, n in sorted(rows)], dtype=np.int64), terms.get(lang, 0))
        for lang, rows in found.items()
    }


class Divergences:
    """Sums over the terms of one task: for each language, one for each pair of sources."""

    def __init__(self, languages: dict[str, Language]):
        self.languages = languages
        self.pairs: dict[str, np.ndarray] = {}

    def add(self, lang: str, terms: pa.Array, row: np.ndarray, sources: pa.Array, counts: np.ndarray) -> Iterator[tuple]:
        """Count in some terms of a language; returns those that most exceed it in each source."""
        known = self.languages[lang]
        place = pc.index_in(sources, pa.array(known.sources)).to_numpy()
        table = np.zeros((len(terms), len(known.sources)), dtype=np.int64)
        table[row, place] = counts
        share = shares(table, known.totals, known.terms)
        sums = self.pairs.setdefault(lang, np.zeros((len(known.sources),) * 2, dtype=np.int64))
        for i in range(len(known.sources)):
            sums[i] += np.abs(share - share[:, i : i + 1]).sum(axis=0)
        excess = share - shares(table.sum(axis=1), int(known.totals.sum()), known.terms)[:, None]
        order = np.empty(len(terms), dtype=np.int64)
        order[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
        for i, source in enumerate(known.sources):
            high = np.flatnonzero((table[:, i] > 0) & (excess[:, i] > 0))
            for t in high[np.lexsort((order[high], -excess[high, i]))[:TOP_TERMS]]:
                yield lang, source, "term", terms[t].as_py(), int(excess[t, i])

    def rows(self) -> Iterator[tuple]:
        for lang, sums in self.pairs.items():
            sources = self.languages[lang].sources
            for i, j in zip(*np.nonzero(sums)):
                yield lang, sources[i], "pair", sources[j], int(sums[i, j])


def source_divergences(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Compare the sources of each language by the terms that they use.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1
    for each source and part, by value, then item).  Part ``pair`` has every other
    source of the language and the sum of all differences between the shares of
    terms in both.  Part ``term`` has the :data:`TOP_TERMS` terms whose share
    exceeds that in the whole language most.  Shares are in billionths.

    Nulls are read as empty, and a source without any text still counts.  Repeated
    rows count each time.  Terms in fewer than ``least_docs`` documents of a
    language are left out; if none remains, all its sources are alike.
    """
    shared_dir(docs.sparkSession)
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    kept = term_stripes(docs).where(F.col("docs") >= least_docs).checkpoint()
    languages = docs.sparkSession.sparkContext.broadcast(_languages(groups, kept))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Divergences(languages.value)
        schema = pa.schema([(c, pa.string()) for c in ("lang", "source", "part", "item")] + [("value", pa.int64())])
        pack = lambda rows: pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                of = batch.filter(pc.equal(batch.column("lang"), lang))
                step = max(1, _CELLS // len(languages.value[lang].sources))
                for first in range(0, of.num_rows, step):
                    part = of.slice(first, step)
                    row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("sources")).to_numpy())
                    sources, counts = part.column("sources").flatten(), part.column("counts").flatten().to_numpy()
                    yield pack(sums.add(lang, part.column("term"), row, sources, counts))
        yield pack(sums.rows())

    other = groups.select("lang", F.col("source").alias("item"))
    alike = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    alike = alike.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = kept.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    sums = found.unionByName(alike).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = sums.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def corpus_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in each language."""
    return source_divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
