"""Busiest airports estimated with bounded memory.

Spark's ``approx_top_k`` aggregate keeps a frequent-items sketch of at most
``max_items`` counters per task and merges the sketches, so memory does not
grow with the number of distinct airports or flights. With ``max_items``
counters the estimate of any item is off by a few multiples of
``M / max_items`` at most (M is the total number of movements); 10,000
counters keep that well inside 0.1% of M.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.schema import REQUIRED

DEFAULT_MAX_ITEMS = 10_000


def approx_top_airports(flights: DataFrame, k: int = 10, max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """At most ``k`` airports with their estimated movements, busiest first, then by code."""
    counted = flights.dropna(subset=REQUIRED["airport_traffic"])
    ends = counted.select(F.explode(F.array("origin", "dest")).alias("airport"))
    sketch = ends.agg(F.expr(f"approx_top_k(airport, {int(k)}, {int(max_items)})").alias("top"))
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("airport"), F.col("t.count").cast("bigint").alias("movements")
    )
    return items.orderBy(F.desc("movements"), F.asc("airport")).limit(k)
