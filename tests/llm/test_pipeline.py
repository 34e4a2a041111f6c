"""The corpus preparation stages, one after the other."""

from __future__ import annotations

import corpus_pipeline
from flightlens.llm import near_duplicates


def test_stages_keep_columns_and_hand_on_what_they_kept(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, odd_dir)
        assert kept.columns == documents.columns
        assert kept.join(documents, "doc_id", "left_anti").isEmpty()
        documents = kept.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, odd_dir)
    assert packed.select("doc_id").distinct().count() == documents.count() > 700


def test_near_copies_that_the_quick_rounds_pass_over_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CLOSEST", 0)  # no text gets a partner in the quick rounds
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[: 300 - n] + [f"v{n}x{i}" for i in range(n)]) for n in range(20)] + ["something else"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 20]
