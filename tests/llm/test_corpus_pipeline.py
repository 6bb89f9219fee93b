"""The pipeline's stages on small tables with odd rows. All texts are made up."""

import os
import random

import corpus_pipeline
from rows import ODD_TEXTS, words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, root long"


def _tables(spark, folder, texts):
    item = " ".join(words(random.Random(1), 40))
    rows = [(k, t, "en", None, len(t or ""), "clash", 7) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(5)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return item


def test_each_stage_keeps_clean_documents_and_columns(spark, scratch_dir):
    rng = random.Random(2)
    clean = [" ".join(words(rng, 90)) for _ in range(12)]
    leaked = " ".join(words(rng, 60) + words(random.Random(1), 40))
    texts = [*clean, clean[0], clean[0] + " again", leaked, clean[1] + " password = hunter2hunter2", *ODD_TEXTS]
    _tables(spark, scratch_dir, texts)
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch_dir)
        assert name == "encoding" or result.columns == docs.columns
        docs = result.checkpoint()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, distinct, unleaked, masked, encoded = kept
    assert good == set(range(16))  # odd texts are short or repeat themselves
    assert distinct == set(range(12)) | {14}
    assert unleaked == masked == encoded == set(range(12))
    assert docs.where("round_trip").count() == 12


def test_pipeline_without_documents(spark, scratch_dir):
    _tables(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
