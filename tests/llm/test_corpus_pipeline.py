import random

import pyarrow as pa

import corpus_pipeline
from roomledger.session import SMALL_BATCHES


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    words = "house water light stone river under garden letter music window paper silver morning winter people number " * 1
    text = lambda: "\n".join(" ".join(rng.choice(words.split()) + rng.choice(["", "s", "ed", "ing"]) for _ in range(12)) for _ in range(6))
    clean = [(i, text(), "en", f"s{i}", 1) for i in range(80)]
    item = " ".join(f"question{i}" for i in range(25))
    odd = [
        (100, None, None, None, None),
        (101, "", "en", None, 0),
        (102, "12 34 !!", "en", None, 8),
        (103, clean[0][1], "en", None, 1),
        (104, clean[1][1].replace("\n", " "), "en", None, 1),
        (105, clean[2][1].split("\n")[0] + " " + item.upper(), "en", None, 1),
        (None, "the garden of people without a number", "en", None, 1),
        (106, clean[3][1].replace("\n", " ").replace("house", "home", 1), "en", None, 1),
        (107, clean[3][1].replace("\n", " ").replace("house", "home", 1), None, None, 1),
        (108, clean[3][1].replace("\n", " ") + " once more", "en", None, 1),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + odd, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert seen["language"] == {*range(80), None, 103, 104, 105, 106, 107, 108}
    assert seen["line_dedup"] == seen["language"] - {103, 107}  # 107 is one long line, the same as 106
    assert 106 in seen["near_dedup"] or 3 in seen["near_dedup"]
    assert 108 not in seen["near_dedup"] and seen["decontamination"] == seen["near_dedup"] - {105}
    assert seen["packing"] == seen["decontamination"] >= set(range(80)) - {1, 3}
    empty = tmp_path / "empty"
    spark.createDataFrame([], schema).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    spark.range(0, 60, 1, 1).selectExpr("id as doc_id", "repeat('word ', 60000) as text").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, data_dir: docs.mapInArrow(sizes, "n long, size long"))])
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.n for r in found) == 60 and max(r["size"] for r in found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_each_stage_alone_uses_small_batches(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, "the house by the river", "en", "a", 22)], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"]) for b in batches)
    long_texts = spark.range(0, 60, 1, 1).selectExpr("repeat('word ', 60000) as text")
    try:
        for name, stage in corpus_pipeline.STAGES:
            for setting, value in before.items():
                spark.conf.set(setting, value)
            stage(spark, docs, str(tmp_path))
            found = long_texts.mapInArrow(sizes, "n long, size long").collect()
            assert sum(r.n for r in found) == 60 and max(r["size"] for r in found) < 2_000_000, name
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
