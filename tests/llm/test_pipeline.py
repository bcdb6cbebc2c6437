"""The corpus pipeline over a small folder: each stage's effect on what it was given."""

import os
from collections import Counter

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")), reason="no tokenizer files")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before, columns = docs.toPandas(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.write_table(stage(spark, docs, root), f"test-{name}")
        after = docs.toPandas()
        if name == "packing":
            assert Counter(after[after.start == 0].doc_id.dropna()) == Counter(before.doc_id.dropna())
            break
        assert docs.columns == columns
        if name == "mixture":
            assert set(after.doc_id.dropna()) <= set(before.doc_id.dropna())
            assert after.doc_id.value_counts().max() <= 2
        elif name == "personal_data":
            assert len(after) == len(before)
        else:
            assert 0.6 * len(before) < len(after) < len(before)
        before = after


def test_run_gives_sequences(spark, sf001):
    assert {"doc_id", "sequence_id", "offset"} <= set(corpus_pipeline.run(spark, sf001).columns)
