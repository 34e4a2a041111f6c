"""Which lines each question rejects or skips, and how many.

One pass over the parsed messages counts everything: rejected lines, and per
question the accepted flights missing a needed field. Counting happens in a
single global aggregate (partial per task), so nothing but the eight counters
reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.schema import FLIGHT_FIELDS, QUESTIONS


def missing_field(required: list[str]) -> Column:
    """The first of ``required`` that is null, or null when all are present."""
    return F.coalesce(*[F.when(F.col(name).isNull(), F.lit(name)) for name in required])


def discard_counts(outcomes: DataFrame) -> DataFrame:
    """``question, rejected, skipped, kept`` from one row per distinct message.

    ``outcomes`` carries a ``reason`` (null for accepted lines) and the typed
    flight fields, as returned by the line or record parsers.
    """
    accepted = F.col("reason").isNull()
    aggs = [F.count_if(~accepted).alias("rejected"), F.count_if(accepted).alias("accepted")]
    for question, required in QUESTIONS:
        aggs.append(F.count_if(accepted & missing_field(required).isNotNull()).alias(question))
    totals = outcomes.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("skipped")) for q, _ in QUESTIONS])
    )
    return totals.select("rejected", "accepted", rows.alias("r")).select(
        F.col("r.question").alias("question"),
        F.col("rejected"),
        F.col("r.skipped").alias("skipped"),
        (F.col("accepted") - F.col("r.skipped")).alias("kept"),
    )


def discarded_flights(flights: DataFrame, key: str = "msg_id") -> DataFrame:
    """One row per (question, flight) the question skips, with the first missing field."""
    tagged = F.array(
        *[F.struct(F.lit(q).alias("question"), missing_field(req).alias("missing")) for q, req in QUESTIONS]
    )
    exploded = flights.select(F.col(key), F.explode(tagged).alias("t"))
    return exploded.where(F.col("t.missing").isNotNull()).select(
        F.col("t.question").alias("question"), F.col(key), F.col("t.missing").alias("missing")
    )


def redelivered_flights(flights: DataFrame, key: str = "msg_id", published: str = "published_at") -> DataFrame:
    """Flights whose nine fields arrived under more than one message id.

    One row per distinct flight (equal in all nine fields, nulls equal) that
    has at least two ``key`` values: how many messages carried it, the first
    and last id and publish time. The grouping is a partial plus final
    aggregate of counters and extremes, so a flight sent very often stays a
    few values per task and no list of ids is built.
    """
    grouped = flights.groupBy(*FLIGHT_FIELDS).agg(
        F.count(F.col(key)).alias("messages"),
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
        F.min(published).alias(f"first_{published}"),
        F.max(published).alias(f"last_{published}"),
    )
    return grouped.where(F.col("messages") > 1)


def compare_results(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored mean delays beside those computed afresh, one row per key found on either side.

    Both sides hold ``result_table, origin, dest, carrier, mean_delay``, each key
    once, and ``computed`` also ``flights``. ``found`` says ``'both'``, ``'stored'``
    or ``'computed'``. The sides are stacked and grouped instead of joined, so
    the columns that a table's key lacks (null) need no special comparison.
    """
    keys = ["result_table", "origin", "dest", "carrier"]
    sides = stored.select(*keys, F.col("mean_delay").alias("stored_delay")).unionByName(
        computed.select(*keys, F.col("mean_delay").alias("computed_delay"), "flights"), allowMissingColumns=True
    )
    merged = sides.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("stored_delay", "computed_delay", "flights")])
    found = F.when(F.col("flights").isNull(), "stored").when(F.col("stored_delay").isNull(), "computed").otherwise("both")
    return merged.select(*keys, found.alias("found"), "stored_delay", "computed_delay", "flights")
