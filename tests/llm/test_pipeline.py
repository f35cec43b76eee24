"""The corpus pipeline on a small made-up folder with odd rows and clashing column names."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(9)

    def prose(n):
        return " ".join(rng.choice(["River", "stone", "cloud,", "field.", "light"]) + str(rng.randrange(99)) for _ in range(n))

    texts = [prose(60) for _ in range(60)]
    texts += [t + " you grobnik" for t in texts[:30]] + ["@@ ## $$ " * 40 + str(i) for i in range(30)]
    texts += [texts[40], None, ""]
    rows = [(i, t, 0.5 + i, "kept", i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, scored_text string, block int, rank int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 90), int(60 <= i < 90)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(range(60)) <= set(found) and not set(range(60, 121)) & set(found)
    assert all(r["score"] == 0.5 + i and r["scored_text"] == "kept" for i, r in found.items())

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(found)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
