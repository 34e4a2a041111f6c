"""Mixing sources, against a plain search through the documents in hash order. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flightlens.llm.source_mix import drawn_documents, mix_sources, target_words

SCHEMA = "doc_id long, source string, text string, size string, taken int"


@pytest.fixture(scope="module")
def documents(spark):
    """A source with half of all documents, a small one, one without a name, one without words, null texts, a very long one."""
    rows = [(i, "big", "w " * (1 + i * 7 % 90)) for i in range(400)]
    rows += [(1000 + i, "small", "w\t\n" * (3 + i)) for i in range(20)]
    rows += [(2000 + i, None, "w " * (i % 5)) for i in range(300)]
    rows += [(3000, "blank", " \n"), (3001, "blank", None), (4000, "long", "word " * 50_000), (4001, "long", "a b")]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame([("big", 1.0), ("blank", 5.0), ("long", 0.5), ("small", 2.0), (None, 3.0)], "source string, weight double")


def test_targets_share_the_excess_of_small_sources():
    assert target_words({"a": 10, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}) == {"a": 30, "b": 60, "c": 120}
    assert target_words({"a": 10, "b": 90}, {"a": 9, "b": 1}, most_copies=1) == {"a": 10, "b": 90}
    assert target_words({"a": 10, "b": 20}, {"b": 1}) == {"a": 0, "b": 30}
    assert target_words({"a": 0, None: 0}, {"a": 1, None: 1}) == {"a": 0, None: 0}
    assert target_words({}, {}) == {}


def test_takes_what_fits_in_hash_order(documents, weights):
    got = {row.doc_id: row for row in mix_sources(documents, weights, tolerance=0).collect()}
    placed = documents.select("doc_id", "source", "text", F.xxhash64("doc_id").alias("place")).orderBy("place").collect()
    size = {row.doc_id: len((row.text or "").split()) for row in placed}
    totals = Counter()
    for row in placed:
        totals[row.source] += size[row.doc_id]
    targets = target_words(totals, {row.source: row.weight for row in weights.collect()})
    left = {source: round(targets[source] - targets[source] // totals[source] * totals[source]) if totals[source] else 0 for source in totals}
    assert len(got) == len(placed)
    for row in placed:
        n, total, target = size[row.doc_id], totals[row.source], targets[row.source]
        copies = int(target // total) if total else 0
        if 0 < n <= left[row.source]:
            copies, left[row.source] = copies + 1, left[row.source] - n
        found = got[row.doc_id]
        assert (found.size, found.source_size, found.taken) == (n, total, copies * n)
        assert found.target == pytest.approx(float(target)) and found.taken <= 3 * n
    assert left["big"] == 0 and Fraction(left[None]) == 0


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    documents = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source"), F.lit("one two").alias("text"))

    def once(weight: float) -> set[int]:
        weights = spark.createDataFrame([("0", weight), ("1", 10.0)], "source string, weight double")
        return {row.doc_id for row in mix_sources(documents, weights).where("source_size = 2000 AND copies = 1 AND doc_id % 2 = 0").collect()}

    assert once(1.0) < once(2.0) < once(4.0)


def test_repeats_null_ids_and_empty_tables(spark, documents, weights):
    odd = spark.createDataFrame([(None, "a", "x y"), (None, "a", "x y"), (7, "a", "z"), (7, "a", "z")], "doc_id long, source string, text string")
    mixed = mix_sources(odd, spark.createDataFrame([("a", 1)], "source string, weight int"))
    assert sorted(tuple(row) for row in mixed.select("size", "taken").collect()) == [(1, 1), (1, 1), (2, 2), (2, 2)]
    assert mix_sources(documents.limit(0), weights).count() == 0


def test_drawn_documents_repeat(documents, weights):
    mix = mix_sources(documents, weights)
    drawn = drawn_documents(documents, mix)
    assert drawn.columns == documents.columns
    assert drawn.count() == mix.agg(F.sum("copies")).first()[0]
