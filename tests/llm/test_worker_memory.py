"""What the text operators leave behind in a Python worker. All texts are made up for the test."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from flightlens.llm import near_duplicates
from flightlens.llm.jobs import vocabulary_file
from flightlens.llm.packing import token_pieces

OPERATORS = {
    "signatures": lambda documents: near_duplicates._signatures(documents, "doc_id", "text", 5),
    "token pieces": lambda documents: token_pieces(documents, vocabulary_file()),
}


def own_megabytes() -> int:
    with open("/proc/self/status") as status:
        return int(re.search(r"RssAnon:\s+(\d+)", status.read())[1]) // 1024


@pytest.mark.parametrize("name", OPERATORS)
def test_a_partition_leaves_no_batches_in_memory(spark, monkeypatch, name):
    works = []
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda frame, work, schema: works.append(work) or frame)
    OPERATORS[name](spark.createDataFrame([], "doc_id long, text string"))

    def partition(batches: int, rows: int):
        for _ in range(batches):
            yield pa.RecordBatch.from_pydict({"id": list(range(rows)), "text": ["some words " * 700] * rows})

    def run(batches: int, rows: int) -> int:
        return sum(1 for _ in works[0](partition(batches, rows)))

    run(1, 500)  # loads what a worker keeps for good
    pa.default_memory_pool().release_unused()
    before = own_megabytes()
    assert run(2, 10_000)
    assert own_megabytes() - before < 25
