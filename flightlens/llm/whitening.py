"""Whitens embeddings: after it their components are uncorrelated and have variance one.

Corpora hold the same vector many times, as copies of a text have the same embedding. Vectors are therefore
put on a grid and grouped, and each distinct one is kept once with its multiplicity. The covariance
is a matrix product over the distinct vectors, weighted by multiplicity and centred before it multiplies, so a large common
offset costs no precision. Each distinct vector is whitened once and joined back to the rows that have it.

Only sums and covariance matrices reach Spark's driver; their size follows from the vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored

#: The grid: each entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this lie off the grid, so that differences and their squares stay exact.
_LARGEST = 2.0**50
#: A vector that more than one in so many rows has is joined by broadcast, so at most so many vectors are.
COMMON = 1_000
#: Components whose variance is this small a part of the largest are rounding errors.
_NOTHING = 1e-12


class Moments(NamedTuple):
    """Weighted count, exact sums per dimension, and the covariance with the count as divisor."""

    n: int
    sums: list[int]
    covariance: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> list:
    """The weighted sum of each dimension; of whole numbers the exact one."""
    entries = vectors.select("n", F.posexplode("x").alias("i", "value"))
    value = F.col("value").cast("decimal(20,0)") if entries.schema["value"].dataType.typeName() == "long" else F.col("value")
    totals = entries.groupBy("i").agg(F.sum(value * F.col("n")).alias("total")).orderBy("i").collect()
    return [row["total"] if isinstance(row["total"], float) else int(row["total"]) for row in totals]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per vector the exact sum of (n * x - sum)**2, or None if a long can't hold it."""
    ends = [(int(low), int(high)) for low, high in zip(x.min(axis=0), x.max(axis=0))]
    widest = max(max(abs(n * low - total), abs(n * high - total), n * abs(low), n * abs(high)) for (low, high), total in zip(ends, sums))
    farthest = max(max(abs(n * low - total), abs(n * high - total)) for (low, high), total in zip(ends, sums))
    if widest < 2**62 and farthest**2 * len(sums) < 2**63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * value - total) ** 2 for value, total in zip(row, sums)) for row in x.tolist()]
    return [value if value < 2**63 else None for value in exact]


def weighted_moments(vectors: DataFrame) -> Moments:
    """Moments of the vectors ``x``, each counted ``n`` times."""
    count, sums = vectors.agg(F.sum("n")).first()[0], _sums(vectors)
    mean = np.array([total / count for total in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column("x")) - mean
                products += (centred * batch.column("n").to_numpy()[:, None]).T @ centred
        if products.any():
            cells = np.flatnonzero(products)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(products.ravel()[cells])], ["cell", "part"])

    parts = vectors.select("x", "n").mapInArrow(multiply, "cell long, part double")
    covariance = np.zeros(len(mean) ** 2)
    for cell, total in parts.groupBy("cell").agg(F.sum("part")).collect():
        covariance[cell] = total / count
    return Moments(count, sums, covariance.reshape(len(mean), -1))


def whiten_embeddings(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32, by_row: bool = True
) -> DataFrame:
    """One row per vector and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Entries are put on a grid of whole numbers first. Components are the directions of the largest variance,
    numbered from 1. ``n`` is the number of vectors fitted, ``explained`` the component's share of all variance,
    and ``deviation`` the exact sum of (n * x - sum of x)**2 over the dimensions, null if it exceeds a long.
    ``identity_error`` is how far the covariance of the result is from the identity matrix.

    The fit counts each row, or with ``by_row=False`` each distinct vector once. Rows are left out if the vector
    is null, holds a null, a value that isn't finite or one beyond 2**50 on the grid, or has another
    length than most. Directions without variance aren't components, so there may be fewer than asked for, and none
    if all vectors are equal. Repeated rows and null keys stay as they are. An empty table gives an empty result.
    """
    entry = lambda c: F.floor(c.cast("double") * SCALE)
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) <= _LARGEST, F.lit(False)))
    given = embeddings.select(embeddings[key].alias("id"), embeddings[vector].alias(vector)).where(usable & (F.size(vector) > 0))
    lengths = given.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = f"{key} {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], result)
    on_grid = given.where(F.size(vector) == lengths["length"]).select("id", F.transform(vector, lambda c: entry(c) + OFFSET).alias("x"))
    digest = F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit("x"), "x").alias("b"))  # 128 bits tell vectors apart
    rows = on_grid.select("id", "x", digest.alias("digest"))
    distinct = rows.groupBy("digest").agg(F.first("x").alias("x"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("n", F.col("copies") if by_row else F.lit(1).cast("long")), "vectors")

    fit = weighted_moments(distinct)
    variances, directions = np.linalg.eigh(fit.covariance)
    kept = np.argsort(-variances, kind="stable")[:components]
    kept = kept[variances[kept] > _NOTHING * max(variances.max(), 0)]
    if not len(kept):
        return embeddings.sparkSession.createDataFrame([], result)
    mean = np.array([total / fit.n for total in fit.sums])
    scaled = directions[:, kept] / np.sqrt(variances[kept])
    explained = variances[kept] / np.trace(fit.covariance)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name) for name in ("digest", "copies", "n")),
                        pa.array(_deviations(x, fit.n, fit.sums), pa.int64()),
                        pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())),
                    ],
                    ["digest", "copies", "n", "deviation", "white"],
                )

    schema = "digest struct<a: long, b: long>, copies long, n long, deviation long, white array<double>"
    white = stored(distinct.mapInArrow(whiten, schema), "whitened")
    error = float(np.abs(weighted_moments(white.select("n", F.col("white").alias("x"))).covariance - np.eye(len(kept))).max())

    # A vector that a large part of all rows has would gather them in one task of a shuffled join.
    total = white.agg(F.sum("copies")).first()[0]
    common, others = white.where(F.col("copies") * COMMON > total), white.where(F.col("copies") * COMMON <= total)
    rest = rows.join(F.broadcast(common.select("digest")), "digest", "left_anti")
    joined = rows.join(F.broadcast(common), "digest").unionByName(rest.join(others, "digest"), allowMissingColumns=True)
    return joined.select("id", "deviation", F.posexplode("white").alias("i", "whitened")).select(
        F.col("id").alias(key),
        (F.col("i") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(explained.tolist()), F.col("i") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
