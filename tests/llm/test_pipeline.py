"""The corpus pipeline over a small table folder."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_on_their_decisions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, rows = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        rows[name] = docs.count()
        assert docs.columns == columns
    assert rows["drop_shared_lines"] == rows["select_quality"] > rows["keep_one_of_each_group"] > 0
    encoded = corpus_pipeline.encode_text(spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("n_tokens > 0").count() > 0
