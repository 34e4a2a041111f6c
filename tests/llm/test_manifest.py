"""The dataset manifest, against trees built in plain Python. All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flightlens.llm import subtree_layout as layout
from flightlens.llm.manifest import build_manifest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, leaf int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    fields = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields))


def tree(row: list[str]) -> tuple[str, list[str]]:
    """The root over a row of digests, and for each of them its siblings on the way up, joined."""
    proofs, members = [""] * len(row), [[i] for i in range(len(row))]
    while len(row) > 1:
        runs = range(0, len(row), 3)
        for at in runs:
            for own in range(at, min(at + 3, len(row))):
                for i in members[own]:
                    proofs[i] += "".join(row[at:own] + row[own + 1 : at + 3])
        members = [sum(members[at : at + 3], []) for at in runs]
        row = [digest(*row[at : at + 3]) for at in runs]
    return row[0], proofs


@pytest.fixture(scope="module")
def documents(spark):
    """Sources of 1 to 100 documents, one without a name; nulls, text beyond ASCII, a very long text."""
    sizes = {None: 4, "a": 1, "b": 100, "é": 10, "z": 28, "B": 3}
    rows, number = [], 0
    for source, size in sizes.items():
        for i in range(size):
            text = None if i % 11 == 5 else f"line {i}\n" * (i % 4) + "ü" * (i == 3) * 100_000
            rows.append((number * 37 % 1009, source, None if i % 7 == 6 else "en", i if i % 5 else None, text, "x", 1))
            number += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_match_trees_in_plain_python(documents, height):
    sources: dict = {}
    for row in documents.orderBy("doc_id").collect():
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf_of(row) for row in sources[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    manifest = build_manifest(documents, height=height)
    got = {row.doc_id: row for row in verify_documents(manifest, documents).collect()}
    assert manifest.root == root and len(got) == documents.count()
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for row, proof in zip(sources[name], proofs):
            assert tuple(got[row.doc_id])[1:] == (leaf_of(row), subroot, root, digest(proof + rest), root, True)


def test_finds_changed_and_missing_documents(documents):
    changed = documents.where("doc_id <> 37").withColumn("text", F.when(F.col("doc_id") == 0, "other").otherwise(F.col("text")))
    checked = verify_documents(build_manifest(documents), changed)
    failed = {row.doc_id: row for row in checked.where("NOT verified").collect()}
    assert set(failed) == {0, 37}
    assert failed[37].folded_root is None and failed[0].folded_root not in (None, failed[0].root)


def test_repeated_rows_null_keys_and_empty_tables(spark, documents):
    few = documents.where("source = 'B'")
    odd = few.unionByName(few).unionByName(few.withColumn("doc_id", F.lit(None).cast("long")))
    checked = verify_documents(build_manifest(odd), odd).collect()
    assert [row.verified for row in checked if row.doc_id is not None] == [True] * 6
    assert [row.folded_root for row in checked if row.doc_id is None] == [None] * 3
    empty = build_manifest(documents.limit(0))
    assert empty.root is None and verify_documents(empty, documents).count() == 0


@pytest.mark.parametrize("levels", range(1, 7))
def test_layout_gives_every_node_its_own_place(levels):
    places = [place for level in layout.addresses(levels) for place in level.tolist()]
    assert sorted(places) == list(range(layout.size(levels)))
    assert layout.addresses(levels)[0].tolist() == [0]
