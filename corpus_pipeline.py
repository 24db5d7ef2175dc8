"""From raw documents to packed training sequences.

Each stage gets what the one before it kept.  All but the last return the
columns of ``documents``; the last returns the pieces of documents with their
place in the training sequences.

A stage's rows are computed when its result is written, so each stage leaves the
session with small batches; :func:`run` puts the settings back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import decontamination, language, lines, near_copies, packing
from roomledger.session import SMALL_BATCHES, run_dir, use_small_batches

#: A text is rejected if its language is less certain than this.
LEAST_CERTAIN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; the model learns from their ``lang``.

    ``lang`` itself is not changed.  Null texts and those without a letter go.
    """
    use_small_batches(spark)
    model = language.train_language_model(docs, language.vocabulary())
    return language.keep_identified(docs, model, LEAST_CERTAIN)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out later copies of line runs, and documents of which nothing else is left."""
    use_small_batches(spark)
    shorter = lines.remove_repeated_lines(docs)
    left = shorter.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long")
    return left.withColumn("n_chars", length).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    use_small_batches(spark)
    return near_copies.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that copy a benchmark item."""
    use_small_batches(spark)
    return decontamination.without_copies(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    use_small_batches(spark)
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    use_small_batches(spark)
    try:
        for name, stage in STAGES:
            target = run_dir(spark, f"corpus_{name}")
            stage(spark, docs, data_dir).write.parquet(target)
            docs = spark.read.parquet(target)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return docs
