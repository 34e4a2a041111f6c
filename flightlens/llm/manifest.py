"""A Merkle manifest of a dataset: one root digest that changes if any document does.

Documents are the leaves, ordered by id within their source. Each source has a tree of its own, and a last
tree joins the sources' roots. Trees are cut into aligned subtrees of a fixed height, so one task holds only
a bounded number of leaves; the roots of these are the leaves of the next stage, until one is left. Stored
subtrees then serve the siblings on the way from any document to the root, which is all that a
later check of that document needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flightlens.llm import subtree_layout as layout
from flightlens.llm.storage import stored

#: Levels below a subtree's root; a subtree has up to 3**7 = 2,187 leaves.
HEIGHT = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """``root`` in hexadecimal (null for an empty dataset), and the tables behind it.

    ``leaves`` has each document's place, ``subtrees`` and ``source_subtrees`` the stored nodes by stage, with
    ``height`` levels below their roots.
    """

    root: str | None
    leaves: DataFrame
    subtrees: list[DataFrame]
    source_subtrees: list[DataFrame]
    height: int


def leaf_digest(documents: DataFrame, fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [documents[field].cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _numbered(frame: DataFrame, *order: str) -> DataFrame:
    """``frame`` with ``place``, its rows numbered from 0 in the given order, nulls first.

    Rows are dealt by ranges and sorted there; only the number of rows per range is summed up in one place.
    """
    dealt = frame.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    dealt = stored(dealt.withColumn("_range", F.shiftright("_at", 33)), "ordered")
    before = F.coalesce(F.sum("rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dealt.groupBy("_range").agg(F.count("*").alias("rows")).select("_range", before.alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit(2**33 - 1))
    return dealt.join(ranges, "_range").select(*frame.columns, place.alias("place"))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtrees with their nodes in storage order, from rows that hold all leaves of one."""
    for batch in batches:
        nodes, levels, sizes = [], [], []
        for given, leaves in zip(batch.column("levels").to_pylist(), batch.column("leaves").to_pylist()):
            sizes.append(len(leaves))
            levels.append(given or layout.levels_for(len(leaves)))
            nodes.append(layout.build([leaf["digest"] for leaf in leaves], levels[-1]))
        names = ["tree", "part", "total", "n_leaves", "levels", "nodes"]
        columns = [*(batch.column(name) for name in names[:3]), *(pa.array(x, pa.int32()) for x in (sizes, levels)), pa.array(nodes, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)


def _subtrees(leaves: DataFrame, most: int, height: int) -> list[DataFrame]:
    """Stored subtrees by stage over the leaves (tree, place, total, digest); ``most`` is the size of the largest tree.

    The last stage has one subtree per tree. A tree's only subtree is as high as it must be, others are of full height.
    """
    stages, width = [], layout.FANOUT**height
    levels = F.when(F.col("total") > width, height + 1)
    while True:
        whole = leaves.groupBy("tree", F.expr(f"place div {width}").alias("part"), "total").agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("leaves")
        )
        schema = "tree long, part long, total long, n_leaves int, levels int, nodes binary"
        stages.append(stored(whole.withColumn("levels", levels).mapInArrow(_build, schema), "subtrees"))
        if most <= width:
            return stages
        most = -(-most // width)
        leaves = stages[-1].select(
            "tree", F.col("part").alias("place"), F.expr(f"(total + {width - 1}) div {width}").alias("total"), _root().alias("digest")
        )


def _root() -> Column:
    return F.substring("nodes", 1, layout.WIDTH)


def build_manifest(
    documents: DataFrame, key: str = "doc_id", source: str = "source", fields: Sequence[str] = FIELDS, height: int = HEIGHT
) -> Manifest:
    """The manifest of ``documents`` over the given fields.

    Null keys and a null source come first in order, repeated rows are leaves of their own. Other columns
    don't enter the digests.
    """
    leaves = documents.select(documents[source].alias("source"), documents[key].alias("id"), leaf_digest(documents, fields).alias("digest"))
    leaves = _numbered(leaves, "source", "id", "digest")
    sources = _numbered(leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("total")), "source")
    sources = stored(sources.withColumnsRenamed({"source": "of", "place": "tree"}), "sources")
    placed = leaves.join(sources, leaves["source"].eqNullSafe(sources["of"]))
    leaves = stored(placed.select("tree", (F.col("place") - F.col("first")).alias("place"), "total", "id", "digest"), "leaves")
    n_sources, largest = sources.agg(F.count("*"), F.max("total")).first()
    if not n_sources:
        return Manifest(None, leaves, [], [], height)
    subtrees = _subtrees(leaves, largest, height)
    roots = subtrees[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_sources).cast("long").alias("total"), _root().alias("digest"))
    source_subtrees = _subtrees(roots, n_sources, height)
    return Manifest(source_subtrees[-1].select(F.lower(F.hex(_root()))).first()[0], leaves, subtrees, source_subtrees, height)


_PATHS = "tree long, part long, source_root binary, steps binary"


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every leaf of a subtree, from that of the subtree's root."""
    for batch in batches:
        for row in batch.to_pylist():
            n, first = row["n_leaves"], row["first"]
            steps = [layout.path(row["nodes"], row["levels"], n, leaf) + row["steps"] for leaf in range(n)]
            columns = [pa.array([row["tree"]] * n, pa.int64()), pa.array(range(first, first + n), pa.int64())]
            columns += [pa.array([row["source_root"]] * n, pa.binary()), pa.array(steps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "part", "source_root", "steps"])


def _descend(stages: Sequence[DataFrame], paths: DataFrame, width: int) -> DataFrame:
    """The paths from the last stage's leaves to the root, given those from the first stage's subtrees."""
    for stage in stages:
        paths = stage.join(paths, ["tree", "part"]).withColumn("first", F.col("part") * width).mapInArrow(_extend, _PATHS)
    return paths


def verify_documents(
    manifest: Manifest, documents: DataFrame, key: str = "doc_id", fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Whether ``documents`` still are what the manifest was built from; one row for each of its leaves.

    ``leaf``, ``subroot`` (its source's root) and ``root`` are the manifest's, ``proof_sha256`` is the digest of all
    siblings on the way up. ``folded_root`` is what the document at hand and these siblings lead to, and
    ``verified`` says whether that is the root. A document that is missing now, or has a null key, has a null
    ``folded_root`` and isn't verified. If several rows have one key, the one with the smallest digest counts.
    """
    spark, root, width = documents.sparkSession, manifest.root, layout.FANOUT**manifest.height
    kind = manifest.leaves.schema["id"].dataType.simpleString()
    schema = f"{key} {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if root is None:
        return spark.createDataFrame([], schema)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                nodes, levels, n, above = part["nodes"], part["levels"], part["n_leaves"], part["steps"]
                folded: dict[bytes, str] = {}  # most documents of a subtree lead to the same digest at its top
                rows = []
                for leaf in part["leaves"]:
                    steps = layout.path(nodes, levels, n, leaf["place"] % width)
                    proof = hashlib.sha256(layout.siblings(steps + above).hex().encode()).hexdigest()
                    found = None
                    if leaf["now"] is not None:
                        top = layout.fold(leaf["now"], steps)
                        found = folded.get(top) or folded.setdefault(top, layout.fold(top, above).hex())
                    rows.append((leaf["id"], leaf["digest"].hex(), part["source_root"].hex(), root, proof, found, found == root))
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), result)], result.names)

    start = spark.createDataFrame([(0, 0, None, b"")], _PATHS)
    sources = _descend(manifest.source_subtrees[::-1], start, width).select(F.col("part").alias("tree"), "steps")
    source_roots = manifest.subtrees[-1].select("tree", F.lit(0).cast("long").alias("part"), _root().alias("source_root"))
    paths = _descend(manifest.subtrees[:0:-1], source_roots.join(sources, "tree"), width)

    now = documents.select(documents[key].alias("id"), leaf_digest(documents, fields).alias("digest")).groupBy("id").agg(F.min("digest").alias("now"))
    members = (
        manifest.leaves.join(now, "id", "left")
        .groupBy("tree", F.expr(f"place div {width}").alias("part"))
        .agg(F.collect_list(F.struct("place", "id", "digest", "now")).alias("leaves"))
    )
    whole = manifest.subtrees[0].join(paths, ["tree", "part"]).join(members, ["tree", "part"])
    result = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return whole.select("n_leaves", "levels", "nodes", "source_root", "steps", "leaves").mapInArrow(check, schema)
