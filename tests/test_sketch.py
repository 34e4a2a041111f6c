"""The sketch-based busiest airports against exact counts.

The estimate may differ from the exact count by at most 0.1% of all
movements, and every airport clearly above the eleventh busiest (by more
than 0.2% of all movements) must be listed.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.operators import metrics, sketch
from flightlens.plans import batch
from flightlens.plans.common import flights
from tests.conftest import data_root

TOP_K = 10


def check_estimate(estimated, exact, k=TOP_K):
    """Assert the error and coverage promises of an estimated top-k against exact counts."""
    total = sum(exact.values())
    assert len(estimated) <= k
    order = [(-m, a) for a, m in estimated]
    assert order == sorted(order)
    for airport, movements in estimated:
        assert abs(movements - exact.get(airport, 0)) <= 0.001 * total, (airport, movements, exact.get(airport))
    counts = sorted(exact.values(), reverse=True)
    eleventh = counts[k] if len(counts) > k else 0
    listed = {a for a, _ in estimated}
    for airport, movements in exact.items():
        if movements - eleventh > 0.002 * total:
            assert airport in listed, airport


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimate_within_bounds_on_tables(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    estimated = [(r.airport, r.movements) for r in batch.approx_top_airports_job(spark, data_dir).collect()]
    exact = {r.airport: r.movements for r in metrics.airport_traffic(flights(spark, data_dir)).collect()}
    assert estimated
    check_estimate(estimated, exact)


def test_estimate_within_bounds_with_hot_airport_and_many_small(spark):
    # Made-up flights: one airport is an end of a third of all movements, a
    # few hubs carry most of the rest, and 40,000 rare airports (more than
    # the sketch has counters) each appear a handful of times.
    n = 600_000
    ids = spark.range(n).repartition(8)
    hot = F.lit("HOT")
    hub = F.concat(F.lit("H"), (F.col("id") % 12).cast("string"))
    rare = F.concat(F.lit("R"), (F.col("id") % 40_000).cast("string"))
    made_up = ids.select(
        F.when(F.col("id") % 3 == 0, hot).otherwise(hub).alias("origin"),
        F.when(F.col("id") % 2 == 0, rare).otherwise(hub).alias("dest"),
    )
    estimated = [(r.airport, r.movements) for r in sketch.approx_top_airports(made_up, TOP_K).collect()]
    exact = {r.airport: r.movements for r in metrics.airport_traffic(made_up).collect()}
    assert estimated[0][0] == "HOT"
    check_estimate(estimated, exact)
