"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_filter_mix_and_pack(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= kept and len(left) > 0.8 * len(kept), name
        kept = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert set(packed["doc_id"]) == kept and packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_one_row_of_each_group_of_copies_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "another text"), (3, "another text"), (4, None)]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r[0] for r in found.collect()) == [1, 3, 4]
