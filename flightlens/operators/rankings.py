"""Rankings: global top-k, top-k per group and full orderings with a rank column.

Ties are broken by the key ascending so every ranking is deterministic.
Global top-k plans as ``TakeOrderedAndProject`` (each task keeps its own k
best, one task merges them); per-group top-k plans as a window with
``WindowGroupLimit``, which drops rows below rank k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this single-partition window.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """Every row of a small, already aggregated result with its ``rank`` in ``order``."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """Per group, the first ``k`` rows in ``order``, with ``rank`` counting from 1."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def sorted_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """A keyed result in ascending key order."""
    return df.orderBy(*keys)
