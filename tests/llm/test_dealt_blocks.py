import numpy as np
from pyspark.sql import functions as F

from roomledger.llm import blocks, dealt_blocks, suffix_tree


def test_numbers_survive_packing():
    numbers = np.array([0, 1, -1, 255, 256, 2**62, -(2**63)])
    assert dealt_blocks.unpack(dealt_blocks.pack(numbers)).tolist() == numbers.tolist()
    assert len(dealt_blocks.unpack(dealt_blocks.pack(numbers[:0]))) == 0
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64))
    gaps = dealt_blocks.pack(np.diff(hashes, prepend=np.uint64(0)))
    assert dealt_blocks.hashes_of(dealt_blocks.unpack(gaps)).tolist() == hashes.tolist()
    assert sum(map(len, gaps[1])) < 7 * len(hashes)


def test_distinct_keys_that_begin_alike():
    keys = np.random.default_rng(2).integers(0, 50, 3_000).astype(np.uint64) + (np.arange(3_000, dtype=np.uint64) % np.uint64(7) << np.uint64(60))
    found, index = dealt_blocks.distinct(keys)
    assert found.tolist() == np.unique(keys).tolist() and (found[index] == keys).all()


def test_texts_are_dealt_once(spark, monkeypatch):
    monkeypatch.setitem(blocks.Blocks.__init__.__kwdefaults__, "block_bytes", 5_000)
    read = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.expr(f"'w' || (id * {i} % 17)") for i in range(1, 30))).alias("text"))
    assert suffix_tree.score_texts(docs.mapInArrow(watch, docs.schema), F.lit(True)).count() == 200
    assert read.value <= 2 * 200  # once for the size of all texts
