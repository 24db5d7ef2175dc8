"""Removal of repeated runs of lines with a distributed suffix array.

Every document is a sequence of line ids.  Its suffixes are sorted by prefix
doubling: ranks by the first line make ranks by the first two, then four, and
so on.  Suffixes that are alone at some length have their final place and drop
out, so each step handles only lines that still repeat, and the last step is the
one that leaves none.

Suffixes of equal rank are an interval of the array with a common prefix of at
least that length.  The earliest of them keeps its lines, and in the others the
prefix is a copy.  Copies that overlap or touch make up the longest repeated
runs: a run of 11 lines is its first eight and its last eight.  Runs shorter than
the shortest one of interest count only if they hold many words, so short common
lines stay.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.session import shared_dir

#: A run of at least so many lines counts as repeated text.
MIN_LINES = 3
#: A shorter run counts too if it holds at least so many words.
MIN_WORDS = 50
_BLANK = r"^[\x20\x09-\x0D]*$"
_WORD = r"[^\x20\x09-\x0D]+"
#: A document is known by its id and text, so repeated rows are one document.
_DOCUMENT = ("doc_id", "version")


def ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by ``rank``, their place in sorted order; suffixes with unique keys drop out.

    Adds ``copied``, false for the earliest suffix of each rank.  Only the
    distinct repeated keys are sorted, so a very frequent line is one row there,
    and Spark can split its suffixes in the join.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "at")
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("_n"), F.min(place).alias("_first")).where("_n > 1").drop("_n")
    order = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("rank", F.monotonically_increasing_id())
    return suffixes.join(order, keys).withColumn("copied", place != F.col("_first")).drop(*keys, "_first").checkpoint()


def extended(suffixes: DataFrame, by: int) -> DataFrame:
    """Rank suffixes by their own rank and that of the suffix ``by`` lines further on."""
    there = Window.partitionBy(*_DOCUMENT).orderBy("at").rangeBetween(by, by)
    pairs = suffixes.drop("copied").withColumn("next", F.max("rank").over(there)).where("next is not null")
    return ranked(pairs.withColumnRenamed("rank", "first"), ["first", "next"])


def repeated_suffixes(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """The suffixes that share their first ``length`` lines with another one.

    ``length`` is ``min_lines``, or less where the lines hold ``min_words``
    words, and every larger power of two at which lines still repeat.  Returns
    also ``doc_id``, ``version`` (hash of the text), ``at`` (the suffix's first
    line, counting lines with a word), ``rank`` (equal for equal beginnings of
    one length, in sorted order) and ``copied`` (an earlier suffix begins alike).
    """
    shared_dir(docs.sparkSession)
    lines = F.filter(F.split("text", "\n"), lambda x: ~x.rlike(_BLANK))
    held = lambda at, n: F.aggregate(F.slice("words", at + 1, F.lit(n)), F.lit(0), lambda a, b: a + b)
    enough = lambda at: F.coalesce(*(F.when(held(at, n) >= min_words, n) for n in range(1, min_lines)), F.lit(min_lines))
    suffixes = (
        docs.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"), F.transform(lines, lambda x: F.regexp_count(x, F.lit(_WORD))).alias("words"))
        .dropDuplicates(list(_DOCUMENT))
        .select(*_DOCUMENT, F.posexplode(F.transform("lines", lambda x, at: F.struct(x.alias("line"), enough(at).alias("enough")))).alias("at", "_line"))
        .select(*_DOCUMENT, "at", "_line.*")
    )
    levels = {1: ranked(suffixes, ["line"])}
    for length in range(2, min_lines + 1):
        half = 1 << (length - 1).bit_length() - 1  # two prefixes of this length, overlapping if need be, make one
        levels[length] = extended(levels[half], length - half)
    length = 1 << min_lines.bit_length() - 1
    while not levels[length].isEmpty():
        levels[2 * length] = extended(levels[length], length)
        length *= 2
    return reduce(DataFrame.unionByName, (level.where(F.col("enough") <= n).withColumn("length", F.lit(n)) for n, level in levels.items())).drop("enough")


def repeated_runs(suffixes: DataFrame) -> DataFrame:
    """The longest runs of lines that are copies of earlier ones.

    Returns ``doc_id``, ``version``, and ``first`` and ``last``, the run's lines.
    """
    before = Window.partitionBy(*_DOCUMENT).orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*_DOCUMENT).orderBy("at", "length").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("at") + F.col("length")
    begins = F.coalesce(F.col("at") > F.max(end).over(before), F.lit(True))
    return (
        suffixes.where("copied")
        .withColumn("begins", begins)
        .withColumn("run", F.sum(F.col("begins").cast("int")).over(so_far))
        .groupBy(*_DOCUMENT, "run")
        .agg(F.min("at").alias("first"), (F.max(end) - 1).alias("last"))
        .drop("run")
    )


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of runs of ``min_lines`` lines or ``min_words`` words, or more.

    Adds ``n_removed``, the number of lines taken out.  Earlier means a
    smaller ``doc_id`` (a null one comes last), or an earlier line of the same
    document.  Lines without a word neither make nor break a run, and they
    stay.  Null and empty texts are returned as they are, repeated rows alike.
    An ``n_removed`` that ``docs`` has already is replaced.
    """
    runs = repeated_runs(repeated_suffixes(docs, min_lines, min_words))
    copies = F.flatten(F.collect_list(F.sequence("first", "last")))
    repeats = runs.groupBy(*_DOCUMENT).agg(copies.alias("repeats")).select(F.col("doc_id").alias("copy_id"), F.col("version").alias("copy_version"), "repeats")

    @F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.LongType())]))
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, repeats):
            if text is None:
                rows.append((None, 0))
                continue
            lines = text.split("\n")
            solid = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
            gone = {solid[i] for i in places}
            rows.append(("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)))
        return pd.DataFrame(rows, columns=["text", "removed"])

    columns = [c for c in docs.columns if c != "n_removed"]
    joined = docs.select(*columns, F.struct("doc_id", F.xxhash64("text").alias("version")).alias("_key")).join(
        repeats, F.col("_key.doc_id").eqNullSafe(F.col("copy_id")) & (F.col("_key.version") == F.col("copy_version")), "left"
    )
    # only texts with copies go to Python
    shorter = joined.withColumn("_cut", cut(F.when(F.col("repeats").isNotNull(), F.col("text")), "repeats"))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.col("_cut.text")).alias("text")
    return shorter.select(*(text if c == "text" else F.col(f"`{c}`") for c in columns), F.coalesce("_cut.removed", F.lit(0)).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of repeated line runs taken out."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "n_removed", "text")
