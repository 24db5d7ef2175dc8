"""Near-duplicate documents by weighted Jaccard similarity.

A document is its shingles of five words, weighted by damped TF-IDF.  Improved
consistent weighted sampling draws samples that agree between two documents as
often as they are similar; bands of samples bring likely pairs together, and
each pair is then verified on all its shingles.

Large groups never become rows of pairs.  In each band bucket the most central
text is compared with all others, and what it matches is one class.  Where
texts are left in different classes, the bucket is compared in blocks, inside
the tasks, so no link between different texts is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import mix, ngrams, slices, split_words, windows
from roomledger.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 4
#: Power of TF-IDF that weighs a shingle.  What thousands of copies share is
#: frequent because it was copied; with full weights, the few words in which
#: they differ would count several times as much and drive them apart.
DAMPING = 0.05
#: Document frequencies are counted in so many slots, which shingles share by hash.
SLOTS = 1 << 18
#: Texts of a bucket that are compared with as many others in one task.
BLOCK_TEXTS = 256
#: A list of texts up to this long is broadcast; a longer one is joined.
BROADCAST_TEXTS = 1_000_000
_WORD = r"[^\x20\x09-\x0D]"
#: A shingle in the comparison of two texts; half of its hash is enough there.
_SHINGLE = np.dtype([("key", "<u4"), ("weight", "<f4")])


class Shingles:
    """The distinct shingles of many texts, with the text and count of each.

    A text of fewer than five words is one shingle.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        hashes = words.hashes()
        grams, at = ngrams(hashes, words.bounds, SHINGLE_WORDS)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        for size in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(words.counts == size)
            grams = np.concatenate([grams, windows(hashes, size)[words.bounds[short]]])
            text = np.concatenate([text, short])
        order = np.lexsort([grams, text])
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        begins = np.flatnonzero(new)
        self.hash, self.text, self.count = grams[begins], text[begins], np.diff(begins, append=len(grams))

    def slot(self) -> np.ndarray:
        return (self.hash >> np.uint64(20)).astype(np.int64) % SLOTS

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Damped TF-IDF."""
        return (self.count * idf[self.slot()]) ** DAMPING


def rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each slot, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(SLOTS, dtype=np.int64), 0
        for batch in batches:
            for part in slices(batch):
                found += np.bincount(Shingles(part.column("text")).slot(), minlength=SLOTS)
                texts += part.num_rows
        slot = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slot, SLOTS)), pa.array(np.append(found[slot], texts))], names=["slot", "n"])  # texts come last

    sums = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS + 1)
    counts[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)


def _uniform(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the hash alone."""
    return ((mix(hashes + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def samples(shingles: Shingles, weights: np.ndarray, texts: int) -> np.ndarray:
    """Consistent weighted samples of each text, one for each of its bins.

    Every shingle falls into one bin by hash, and each bin draws one sample.  An
    empty bin takes that of the next one that has any.
    """
    h = shingles.hash
    r = -np.log(_uniform(h, 1) * _uniform(h, 2))
    c = -np.log(_uniform(h, 3) * _uniform(h, 4))
    shift = _uniform(h, 5)
    step = np.floor(np.log(weights) / r + shift)
    rank = np.log(c) - r * (step - shift) - r
    size = BANDS * BAND_SAMPLES
    cell = shingles.text * size + (h % np.uint64(size)).astype(np.int64)
    order = np.lexsort([rank, cell])
    first = order[np.flatnonzero(np.diff(cell[order], prepend=-1))]
    drawn = np.zeros(texts * size, dtype=np.uint64)
    drawn[cell[first]] = mix(h[first] + step[first].astype(np.int64).astype(np.uint64))
    full = np.zeros(texts * size, dtype=bool)
    full[cell[first]] = True
    place = np.where(full.reshape(texts, size), np.arange(size), 2 * size)
    place = np.hstack([place, np.where(place < size, place + size, place)])
    ahead = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :size] % size
    return np.take_along_axis(drawn.reshape(texts, size), ahead, axis=1)


def _bands(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Each distinct text's ``key`` and its ``bucket`` in every band."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles = Shingles(part.column("text"))
                drawn = samples(shingles, shingles.weights(shared.value), part.num_rows).reshape(-1, BAND_SAMPLES)
                buckets = windows(np.hstack([drawn, np.tile(np.arange(BANDS, dtype=np.uint64), part.num_rows)[:, None]]).ravel(), BAND_SAMPLES + 1)[:: BAND_SAMPLES + 1]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.FixedSizeListArray.from_arrays(pa.array(buckets.view(np.int64)), BANDS).cast(pa.list_(pa.int64()))], names=["key", "buckets"])

    return docs.mapInArrow(draw, "key string, buckets array<long>")


def _profiles(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The weighted shingles of each text, packed and sorted by hash."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                s = Shingles(part.column("text"))
                packed = np.zeros(len(s.hash), dtype=_SHINGLE)
                packed["key"], packed["weight"] = s.hash >> np.uint64(32), s.weights(shared.value)
                ends = np.searchsorted(s.text, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["key", "shingles"])

    return texts.mapInArrow(weigh, "key string, shingles binary")


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    _, i, j = np.intersect1d(a["key"], b["key"], return_indices=True)
    both = float(np.minimum(a["weight"][i], b["weight"][j]).sum(dtype=np.float64))
    return both / (float(a["weight"].sum(dtype=np.float64)) + float(b["weight"].sum(dtype=np.float64)) - both)


def _similar(pairs: DataFrame, profiles: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose weighted Jaccard similarity is ``least`` or more."""
    side = lambda name: profiles.select(F.col("key").alias(name), F.col("shingles").alias(f"{name}_shingles"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("a_shingles"), batch.column("b_shingles"))
            same = [weighted_jaccard(*(np.frombuffer(x.as_buffer(), _SHINGLE) for x in pair)) >= least for pair in sets]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_shingles", "b_shingles").mapInArrow(verify, "a string, b string")


def _similar_in_blocks(members: DataFrame, banded: DataFrame, profiles: DataFrame, least: float) -> DataFrame:
    """All similar pairs ``a``, ``b`` of different labels that share a bucket.

    The texts of a bucket are cut into blocks, and each two blocks are compared
    by a task of their own.  So the pairs themselves never become rows, and a
    task holds two blocks however large the bucket is.  A pair that shares
    several buckets is compared in the first of them.
    """
    own = members.withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    spread = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = spread.select("bucket", "key", "label", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        label, block = (table.column(c).to_pandas().to_numpy() for c in ("label", "own"))
        keys, here = table.column("key").to_pylist(), table.column("bucket")[0].as_py()
        buckets = np.array(table.column("buckets").to_pylist(), dtype=np.int64)
        sets = [np.frombuffer(x.as_buffer(), _SHINGLE) for x in table.column("shingles")]
        weight = np.array([x["weight"].sum(dtype=np.float64) for x in sets])
        two, found = len(set(block)) > 1, []
        for i in range(len(keys) - 1):
            same = buckets[i + 1 :] == buckets[i]
            mine = buckets[i][same.argmax(axis=1)] == here
            close = np.minimum(weight[i + 1 :], weight[i]) >= least * np.maximum(weight[i + 1 :], weight[i])
            for j in np.flatnonzero(mine & close & ((block[i + 1 :] != block[i]) | (not two))) + i + 1:
                if label[i] != label[j] and weighted_jaccard(sets[i], sets[j]) >= least:
                    found.append((keys[i], keys[j]))
                    label[label == label[j]] = label[i]
        return pa.table([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=["a", "b"])

    return cells.join(banded, "key").join(profiles, "key").groupBy("bucket", "x", "y").applyInArrow(compare, "a string, b string")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked classes one label, the smallest; ``labels`` has ``key`` and ``label``."""
    of = lambda name: labels.select(F.col("key").alias(name), F.col("label").alias(f"{name}_label"))
    ends = links.join(of("a"), "a").join(of("b"), "b").select(F.array("a_label", "b_label").alias("ends"))
    both = ends.select(F.explode(F.array("ends", F.reverse("ends"))).alias("ends"))
    edges = both.select(F.col("ends")[0].alias("x"), F.col("ends")[1].alias("y")).distinct().checkpoint()
    roots = edges.groupBy(F.col("x").alias("label")).agg(F.least("x", F.min("y")).alias("root")).checkpoint()
    changed = True
    while changed:
        near = edges.join(roots.withColumnRenamed("label", "y"), "y").groupBy(F.col("x").alias("label")).agg(F.min("root").alias("near"))
        step = roots.join(near, "label").select("label", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        jump = step.select(F.col("label").alias("root"), F.col("root").alias("next"))
        after = step.join(jump, "root").select("label", "before", F.least("root", "next").alias("root")).checkpoint()
        changed = not after.where("root != before").isEmpty()
        roots = after.select("label", "root")
    return labels.join(roots, "label", "left").select("key", F.coalesce("root", "label").alias("label")).checkpoint()


def text_classes(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near copies among texts.

    ``texts`` has ``text``, with a word in each, and its hash as ``key``.
    Returns ``key`` and ``label`` of those that may have a near copy; texts of
    one class have the same label.
    """
    idf = rarity(texts)
    banded = _bands(texts, idf).dropDuplicates(["key"]).checkpoint()
    placed = banded.select("key", F.explode("buckets").alias("bucket"))
    members = placed.join(placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")
    # a text that meets many others is likely what they were copied from, so it is compared first
    central = members.groupBy("key").agg(F.sum("size").alias("met"))
    members = members.join(central, "key").select("bucket", "key", "met").checkpoint()
    chosen = members.select("key").distinct().checkpoint()
    profiles = _profiles(texts.join(F.broadcast(chosen) if chosen.count() <= BROADCAST_TEXTS else chosen, "key", "left_semi").dropDuplicates(["key"]), idf).persist()

    first = members.groupBy("bucket").agg(F.max(F.struct("met", "key")).alias("central")).select("bucket", F.col("central.key").alias("a"))
    pairs = members.join(first, "bucket").where("key != a").select(F.least("a", "key").alias("a"), F.greatest("a", "key").alias("b")).distinct()
    labels = _joined(chosen.withColumn("label", F.col("key")), _similar(pairs, profiles, similarity))

    known = members.drop("met").join(labels, "key")
    apart = known.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low != high")
    rest = known.join(apart.select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")), "bucket")
    labels = _joined(labels, _similar_in_blocks(rest, banded, profiles, similarity))
    profiles.unpersist()
    return labels


def _has_word() -> Column:
    return F.coalesce(F.col("text").rlike(_WORD), F.lit(False))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``key`` and ``label``.

    ``class_id`` is the smallest ``doc_id`` among the document's exact and near
    copies, null only if all of theirs are.  ``key`` is the hash of the text,
    and documents of one class have the same ``label``.  A null or empty text
    is a class of its own, without key and label.  Repeated rows are in one
    class.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.when(_has_word(), F.md5("text")).alias("key"))
    labels = text_classes(keyed.where("key is not null").select("key", "text"), similarity)
    rows = keyed.select("doc_id", "key").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    first = rows.where("key is not null").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    class_id = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return rows.join(first, "label", "left").select("doc_id", class_id.alias("class_id"), "key", "label")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class, that with the smallest ``doc_id``; all columns stay.

    Null and empty texts are all kept; of repeated rows one is.
    """
    classes = near_duplicate_classes(docs, similarity).where("key is not null")
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("label", "class_id").agg(F.min("key").alias("_key"))
    kept = kept.select("_key", F.col("class_id").alias("_first")).checkpoint()
    same = docs.where(_has_word()).withColumn("_key", F.md5("text")).join(kept, "_key").where(F.col("doc_id").eqNullSafe(F.col("_first")))
    return same.dropDuplicates(["_key"]).select(*(F.col(f"`{c}`") for c in docs.columns)).union(docs.where(~_has_word()))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id")
