"""Mixes the sources of a corpus to target weights.

Every source gets a target in words by its weight. A target above the source's size takes every document
once or more, and what is left over is a budget for one more copy of some of them. Which documents get it
follows from a hash of their ids: a histogram of words by source and hash bucket shows in which bucket the
budget runs out, only that bucket is looked at again with finer buckets, and a document is taken if its
hash lies below the threshold found. Nothing is sorted, and a larger budget has a higher threshold, so it
keeps the documents of a smaller one.

A long document at the threshold can leave much of a small budget open. The search then goes on behind it
with the documents that still fit, so each source has a short list of thresholds with falling size limits.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Each histogram has 2**12 buckets per source, so six of them tell any two 64-bit hashes apart.
_SHIFTS = (52, 40, 28, 16, 4, 0)
_FIRST, _LAST = -(2**63), 2**63 - 1


def target_words(sizes: Mapping[Any, int], weights: Mapping[Any, float], most_copies: int = 3) -> dict[Any, Fraction]:
    """Words that each source gives to a mix as large as all sources together.

    No source gives more than ``most_copies`` times its size; the excess is shared again among the
    others by weight until none is above. Sources without a positive weight give nothing.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    sharing = {source: Fraction(weights[source]) for source in sizes if (weights.get(source) or 0) > 0}
    left = Fraction(sum(sizes.values()))
    while sharing:
        unit = left / sum(sharing.values())
        full = [source for source, weight in sharing.items() if unit * weight > most_copies * sizes[source]]
        if not full:
            return targets | {source: unit * weight for source, weight in sharing.items()}
        for source in full:
            targets[source] = Fraction(most_copies * sizes[source])
            left -= targets[source]
            del sharing[source]
    return targets


def _edges(documents: DataFrame, open_budgets: Mapping[Any, tuple[int, int]]) -> dict[Any, tuple[int, int, int]]:
    """Where each source's budget runs out in hash order.

    ``open_budgets`` has the first hash to look at and the words left per source. The result has the
    first and the last hash of the bucket that no longer fits, and the words before it. Sources whose
    fitting documents all have room are missing from it.
    """
    spark, kind = documents.sparkSession, documents.schema["source"].dataType.simpleString()
    regions = {source: (start, _LAST, words, words) for source, (start, words) in open_budgets.items()}
    edges: dict[Any, tuple[int, int, int]] = {}
    for shift in _SHIFTS:
        wanted = spark.createDataFrame(
            [(source, *region) for source, region in regions.items()], f"of {kind}, low long, high long, most long, room long"
        )
        buckets = (
            documents.join(wanted, documents["source"].eqNullSafe(wanted["of"]))
            .where("place BETWEEN low AND high AND size BETWEEN 1 AND most")
            .groupBy("of", "room", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        )
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossing = buckets.withColumn("upto", upto).where("upto > room").groupBy("of").agg(F.min(F.struct("bucket", "upto", "words", "n")).alias("edge"))
        narrowed = {}
        for source, edge in crossing.collect():
            low, high, most, room = regions[source]
            before = edge["upto"] - edge["words"]
            first = edge["bucket"] << shift
            last = first + (1 << shift) - 1
            edges[source] = first, last, most - room + before
            if edge["n"] > 1 and shift:
                narrowed[source] = max(low, first), min(high, last), most, room - before
        regions = narrowed
        if not regions:
            break
    return edges


def _thresholds(documents: DataFrame, budgets: Mapping[Any, int], tolerance: float) -> dict[Any, list[tuple[int, int, int]]]:
    """Per source the ranges of hashes that its budget takes, each with the longest document taken there."""
    ranges: dict[Any, list[tuple[int, int, int]]] = {source: [] for source in budgets}
    left = {source: (_FIRST, words) for source, words in budgets.items() if words > 0}
    while left:
        edges, following = _edges(documents, left), {}
        for source, (start, words) in left.items():
            first, last, taken = edges.get(source, (_LAST, _LAST, words))
            ranges[source].append((start, first - 1 if source in edges else _LAST, words))
            if source in edges and last < _LAST and words - taken > tolerance * budgets[source]:
                following[source] = last + 1, words - taken
        left = following
    return ranges


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    most_copies: int = 3,
    tolerance: float = 0.001,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``weights`` has one row per source with its ``weight``; sources that it lacks give nothing. ``size``
    counts words, ``target`` is the source's share of the mix in words (see ``target_words``), ``copies`` says
    how often the mix repeats the document and ``taken`` how many words that makes. A source stays below its
    target by at most ``tolerance`` of its last copy's budget, or by less than any document that it could still add.

    The choice depends on ids and sizes alone, so reruns agree. Null and empty texts have size 0. Rows that
    share an id are taken together or not at all, null ids included. A null source is a source like
    any other. An empty table gives an empty result. The driver holds a few numbers per source.
    """
    sizes = stored(
        documents.select(
            documents[key].alias("id"),
            documents[source].alias("source"),
            F.coalesce(F.regexp_count(documents[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(documents[key]).alias("place"),
        ),
        "sizes",
    )
    size_of = dict(sizes.groupBy("source").agg(F.sum("size")).collect())
    targets = target_words(size_of, dict(weights.select("source", "weight").collect()), most_copies)
    whole = {name: int(target // size_of[name]) if size_of[name] else 0 for name, target in targets.items()}
    ranges = _thresholds(sizes, {name: round(target - whole[name] * size_of[name]) for name, target in targets.items()}, tolerance)
    plan = documents.sparkSession.createDataFrame(
        [(name, size_of[name], float(targets[name]), whole[name], ranges[name]) for name in size_of],
        f"of {sizes.schema['source'].dataType.simpleString()}, source_size long, target double, whole int, "
        "ranges array<struct<first: long, last: long, most: long>>",
    )
    once_more = F.exists("ranges", lambda r: F.col("place").between(r["first"], r["last"]) & (F.col("size") <= r["most"]))
    mixed = sizes.join(plan, sizes["source"].eqNullSafe(plan["of"])).withColumn("copies", F.col("whole") + once_more.cast("int"))
    return mixed.select(F.col("id").alias(key), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def drawn_documents(documents: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as its ``copies`` say; ids must be unique, null ids are left out."""
    times = mix.where("copies > 0").select(F.col(key).alias("_id"), "copies")
    repeated = documents.join(times, documents[key] == times["_id"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*(documents[name] for name in documents.columns))
