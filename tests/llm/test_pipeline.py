"""The corpus pipeline from documents to training sequences."""

from __future__ import annotations

import corpus_pipeline
from starcast.llm import quality_rules, similarity_join


def test_stages_act_on_what_the_last_one_kept(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test-stage")
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and docs.count() == len(left), name
        ids = left
        if name == "quality rules":
            assert quality_rules.judge(docs).where("not quality_rules.kept").count() == 0
        if name == "near duplicates":
            assert similarity_join.near_duplicates(docs).where("doc_id != component_id").count() == 0
        if name == "repeated passages":
            assert docs.where("n_chars != length(text)").count() == 0
    assert len(ids) > 500
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == ids


def test_stages_take_odd_rows(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = [(None, None), (1, None), (1, None), (2, ""), (3, "word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() >= 0
        assert stage(spark, docs.limit(0), root).count() == 0
