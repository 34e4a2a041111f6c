"""Streaming questions.

Each job parses the message stream with the same expressions as the batch
parser, counts each ``msg_id`` once (a streaming ``dropDuplicates`` whose state
is checkpointed, so a restart or a replayed message adds nothing) and keeps
its answer in a keyed table below ``root``:

* running rankings and means run in ``complete`` mode; their state has one row
  per airport, carrier, weekday or route, and each micro-batch stores and shows
  all of them, also those that it left unchanged;
* trip legs are a stateless filter merged into a table partitioned by date, of
  which a micro-batch touches only its own dates.

Every sink adds a version named after the micro-batch id; a replayed batch
adds the same rows to the same version, which readers collapse. The dedupe state grows
with the number of distinct messages; on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) and fix
``spark.sql.shuffle.partitions`` before the first run, because the checkpoint
pins the number of state partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlens.operators import metrics, quality, rankings, trips
from flightlens.schema import FLIGHT_FIELDS, FLIGHT_SCHEMA, LEG_FIELDS
from flightlens.sources.flight_lines import parse_messages
from flightlens.sources.results import (
    append_version,
    latest_rows,
    preview_results,
    read_keyed_table,
    winning_writes,
)



# Parsing ----------------------------------------------------------------------


def parsed_messages(lines: DataFrame) -> DataFrame:
    """Every message with its ``reason`` (null when accepted) and typed fields."""
    return parse_messages(lines, ["msg_id", "published_at"])


def unique_messages(lines: DataFrame) -> DataFrame:
    """Parsed messages, each ``msg_id`` once, in the micro-batch where it first arrives."""
    return parsed_messages(lines).dropDuplicates(["msg_id"])


def accepted_flights(lines: DataFrame, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Accepted flights of the stream, each ``msg_id`` once.

    ``only`` picks some of them before repeated messages are dropped, so the
    state of that step holds no messages that the job doesn't ask for.
    """
    accepted = parsed_messages(lines).where(F.col("reason").isNull()).drop("reason")
    return (accepted if only is None else only(accepted)).dropDuplicates(["msg_id"])


# Running a stream ---------------------------------------------------------------

# The most rows of a listing that are printed; the stored table has all.
LISTED = 1_000


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = None,
    timeout: float | None = None,
) -> StreamingQuery:
    """Start a stream with checkpointed state and wait for it.

    ``trigger=None`` processes what is available now and stops; otherwise it
    is a processing-time interval such as ``'2 seconds'`` and the stream runs
    until ``timeout`` seconds have passed, then is stopped, even within a batch. Restarting
    with the same checkpoint resumes where the last run stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def _versioned_sink(
    root: str,
    *,
    partition_by: tuple[str, ...] = (),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    show: Callable[[DataFrame], DataFrame] | None = None,
    rows: int = 10,
    title: str = "",
):
    """A ``foreachBatch`` sink that stores each micro-batch as one version of a keyed table.

    ``prepare`` reduces the batch to the rows to store. ``show`` picks
    the rows printed after the batch; the batch is then kept in memory (or on
    disk) while it is stored and shown, so the micro-batch's parse,
    de-duplication and state update run once, not once per use.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        if show is not None:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = prepare(batch) if prepare is not None else batch
            append_version(stored, root, batch_id, partition_by=partition_by)
            if show is not None:
                preview_results(show(batch), rows, f"{title} after batch {batch_id}")
        finally:
            if show is not None:
                batch.unpersist()

    return sink


# Running rankings (complete mode) -------------------------------------------------


def stream_top_airports(
    lines: DataFrame,
    root: str,
    k: int = 10,
    show: bool = True,
) -> DataStreamWriter:
    """Running movements per airport; every micro-batch stores them and shows the top ``k``."""
    counts = metrics.airport_traffic(accepted_flights(lines))
    top = (lambda b: rankings.top_k(b, [F.desc("movements"), F.asc("airport")], k)) if show else None
    return counts.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=top,
            rows=k,
            title="top airports",
        )
    )


def stream_top_carriers(
    lines: DataFrame,
    root: str,
    k: int = 10,
    show: bool = True,
) -> DataStreamWriter:
    """Running mean arrival delay per carrier; every micro-batch shows the best ``k``."""
    means = metrics.carrier_arrival_delay(accepted_flights(lines))
    top = (lambda b: rankings.top_k(b, [F.asc("mean_delay"), F.asc("carrier")], k)) if show else None
    return means.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=top,
            rows=k,
            title="top carriers",
        )
    )


def stream_rank_weekdays(
    lines: DataFrame,
    root: str,
    show: bool = True,
) -> DataStreamWriter:
    """Running mean arrival delay per weekday, ranked after every micro-batch."""
    means = metrics.weekday_arrival_delay(accepted_flights(lines))
    ranked = (lambda b: rankings.rank_all(b, [F.asc("mean_delay"), F.asc("day_of_week")])) if show else None
    return means.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=ranked,
            rows=7,
            title="weekdays",
        )
    )


def stream_discard_counts(
    lines: DataFrame,
    root: str,
    show: bool = True,
) -> DataStreamWriter:
    """Running rejected and skipped counts per question, reported after every micro-batch."""
    outcomes = unique_messages(lines)
    counts = quality.discard_counts(outcomes)
    return counts.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=(lambda b: b) if show else None,
            rows=8,
            title="discard counts",
        )
    )


# Keyed means (complete mode) ----------------------------------------------------------


def stream_airport_carrier_delay(
    lines: DataFrame,
    airports: DataFrame,
    root: str,
    show: bool = True,
) -> DataStreamWriter:
    """Mean departure delay per watched airport and carrier, all of them listed after every micro-batch."""
    watched = accepted_flights(lines, lambda flights: metrics.filter_airports(flights, airports))
    means = metrics.airport_carrier_delay(watched)
    shown = (lambda b: b.orderBy("origin", "carrier")) if show else None
    return means.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=shown,
            rows=LISTED,
            title="airport carriers",
        )
    )


def stream_airport_dest_delay(
    lines: DataFrame,
    airports: DataFrame,
    root: str,
    show: bool = True,
) -> DataStreamWriter:
    """Mean departure delay for every route; the rows of watched airports are shown."""
    means = metrics.airport_dest_delay(accepted_flights(lines))
    shown = (lambda b: metrics.filter_airports(b, airports).orderBy("origin", "dest")) if show else None
    return means.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=shown,
            rows=LISTED,
            title="airport destinations",
        )
    )


def stream_route_carrier_delay(
    lines: DataFrame,
    routes: DataFrame,
    root: str,
    show: bool = True,
) -> DataStreamWriter:
    """Mean arrival delay per watched route and carrier."""
    means = metrics.route_carrier_delay(accepted_flights(lines, lambda flights: metrics.filter_routes(flights, routes)))
    shown = (lambda b: b.orderBy("origin", "dest", "carrier")) if show else None
    return means.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=shown,
            rows=LISTED,
            title="route carriers",
        )
    )


def stream_route_arrival_delay(
    lines: DataFrame,
    routes: DataFrame,
    root: str,
    show: bool = True,
) -> DataStreamWriter:
    """Mean arrival delay per watched route."""
    means = metrics.route_arrival_delay(accepted_flights(lines, lambda flights: metrics.filter_routes(flights, routes)))
    shown = (lambda b: b.orderBy("origin", "dest")) if show else None
    return means.writeStream.outputMode("complete").foreachBatch(
        _versioned_sink(
            root,
            show=shown,
            rows=LISTED,
            title="routes",
        )
    )


LISTING_KEY = ["result_table", "origin", "dest", "carrier"]


def stream_watched_listings(
    lines: DataFrame,
    airports: DataFrame,
    routes: DataFrame,
    root: str,
) -> DataStreamWriter:
    """All running means of the watched airports and routes, listed in key order after every micro-batch.

    One aggregate in ``complete`` mode holds all four kinds of means, so each
    listing also has the rows that its micro-batch left unchanged.
    """

    def watched(flights: DataFrame) -> DataFrame:
        at_airport = airports.select("origin", F.lit(True).alias("at_airport"))
        on_route = routes.select("origin", "dest", F.lit(True).alias("on_route"))
        marked = flights.join(at_airport, ["origin"], "left").join(on_route, ["origin", "dest"], "left")
        return marked.where(F.coalesce("at_airport", "on_route"))

    by_airport, by_route = (F.coalesce(name, F.lit(False)) for name in ("at_airport", "on_route"))
    means = metrics.keyed_means(
        accepted_flights(lines, watched),
        {"airport_carrier": by_airport, "airport_dest": by_airport, "route_carrier": by_route, "route_delay": by_route},
    )

    def numbered(batch: DataFrame) -> DataFrame:
        # The watchlists bound the rows of a listing.
        order = Window.partitionBy("result_table").orderBy("origin", "dest", "carrier")
        return batch.withColumn("position", F.row_number().over(order))

    sink = _versioned_sink(root, prepare=numbered)
    return means.writeStream.outputMode("complete").foreachBatch(sink)


def read_current(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The current rows of a table kept by one of the streams above."""
    return read_keyed_table(spark, root, keys)


# Per-batch traffic ----------------------------------------------------------------


def stream_batch_traffic(lines: DataFrame, root: str) -> DataStreamWriter:
    """Movements per airport within each micro-batch (not cumulative), tagged with the batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = metrics.airport_traffic(batch).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        append_version(counts, root, batch_id)

    return accepted_flights(lines).writeStream.outputMode("append").foreachBatch(sink)


# Ingest ---------------------------------------------------------------------------


def stream_ingest_flights(lines: DataFrame, flights_path: str) -> DataStreamWriter:
    """Append each accepted message once to a Parquet flights table (file sink, exactly once)."""
    flights = accepted_flights(lines).select("msg_id", *FLIGHT_FIELDS)
    return flights.writeStream.outputMode("append").format("parquet").option("path", flights_path)


def stream_quarantine(lines: DataFrame, quarantine_path: str) -> DataStreamWriter:
    """Append each rejected message once, with its reason, to a quarantine table."""
    rejects = parse_messages(lines, ["msg_id", "value"]).where(F.col("reason").isNotNull())
    return (
        rejects.select("msg_id", "value", "reason")
        .dropDuplicates(["msg_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
    )


# Trip legs ------------------------------------------------------------------------

LEG_KEY = ["origin", "dest", "flight_date", "dep_time", "carrier", "flight_num"]
LEG_WINNER = ["published_at", "msg_id"]
# How much earlier than one already seen a message may be published and still be paired.
IN_ORDER_WITHIN = "10 minutes"


def request_airports(requests: DataFrame) -> DataFrame:
    """Airport codes of the requests with their roles: first-leg origin, hub or final destination.

    One row per distinct code, so the table grows with the number of airports
    named in requests, not with the number of requests. Spark broadcasts it
    to the stream when its size estimate is under the broadcast threshold,
    and shuffles it otherwise.
    """
    roles = (
        requests.select(F.col("origin").alias("code"), F.lit("x").alias("role"))
        .unionByName(requests.select(F.col("hub").alias("code"), F.lit("y").alias("role")))
        .unionByName(requests.select(F.col("dest").alias("code"), F.lit("z").alias("role")))
    )
    return roles.groupBy("code").agg(
        F.max(F.col("role") == "x").alias("is_x"),
        F.max(F.col("role") == "y").alias("is_y"),
        F.max(F.col("role") == "z").alias("is_z"),
    )


def stream_candidate_legs(
    lines: DataFrame,
    requests: DataFrame,
    root: str,
    year: int = 2008,
) -> DataStreamWriter:
    """Store the legs of ``year`` that can serve a requested trip, keyed so repeats collapse.

    A leg qualifies as a morning leg from a first-leg origin to a hub, or an
    afternoon leg from a hub to a final destination, with 12:00 fitting both
    (the airport lists act as sets). Each micro-batch keeps, per leg key, its
    latest message and writes it into the date partitions it touches.
    """
    roles = request_airports(requests)
    at_origin = roles.select(
        F.col("code").alias("origin"), F.col("is_x").alias("o_x"), F.col("is_y").alias("o_y")
    )
    at_dest = roles.select(F.col("code").alias("dest"), F.col("is_y").alias("d_y"), F.col("is_z").alias("d_z"))
    parsed = parsed_messages(lines).where(F.col("reason").isNull())
    legs = metrics.flights_in_year(metrics.valid_flights(parsed, LEG_FIELDS), year)
    joined = legs.join(at_origin, ["origin"], "inner").join(at_dest, ["dest"], "inner")
    morning = F.col("o_x") & F.col("d_y") & trips.is_morning("inclusive")
    afternoon = F.col("o_y") & F.col("d_z") & trips.is_afternoon("inclusive")
    candidates = joined.where(morning | afternoon).select(*LEG_KEY, "arr_delay", *LEG_WINNER)

    def winners(batch: DataFrame) -> DataFrame:
        # Cluster the winners by date so each date gets few files; with adaptive
        # execution a date holding many legs is split over several tasks
        # instead of landing in one.
        return latest_rows(batch, LEG_KEY, LEG_WINNER).hint("rebalance", "flight_date")

    sink = _versioned_sink(
        root,
        partition_by=("flight_date",),
        prepare=winners,
    )
    return candidates.writeStream.outputMode("append").foreachBatch(sink)


def stream_corrected_flights(
    lines: DataFrame,
    corrections: DataFrame,
    root: str,
) -> DataStreamWriter:
    """One current row per flight from first messages and corrections, whatever their order of arrival.

    The latest message decides a flight's delays and day; published at the same
    time, a correction beats a first message, then the higher ``msg_id`` wins.
    ``messages`` counts the flight's accepted messages of both streams.
    """
    sent = parsed_messages(lines).withColumn("correction", F.lit(False))
    resent = parsed_messages(corrections).withColumn("correction", F.lit(True))
    accepted = sent.unionByName(resent).where(F.col("reason").isNull()).dropDuplicates(["correction", "msg_id"])
    latest = F.max(F.struct("published_at", "correction", "msg_id", "day_of_week", "dep_delay", "arr_delay"))
    flights = accepted.groupBy(*LEG_KEY).agg(latest.alias("latest"), F.count(F.lit(1)).alias("messages"))
    values = [F.col(f"latest.{name}") for name in ("day_of_week", "dep_delay", "arr_delay", "published_at")]
    sink = _versioned_sink(root)
    return flights.select(*LEG_KEY, *values, "messages").writeStream.outputMode("update").foreachBatch(sink)


def stream_correction_lag(lines: DataFrame, corrections: DataFrame, path: str, within: str = "24 hours") -> DataStreamWriter:
    """Each flight message with every correction of the same flight published up to ``within`` later.

    ``lag_seconds`` is the time between them and ``delay_change`` the correction's arrival delay less the
    message's. Both streams must deliver messages in order of ``published_at``, but for ``IN_ORDER_WITHIN``;
    their state then holds no message for longer than it can still be corrected. Null fields compare equal.
    """

    def accepted(messages: DataFrame, prefix: str) -> DataFrame:
        flights = parsed_messages(messages).where(F.col("reason").isNull()).withWatermark("published_at", IN_ORDER_WITHIN)
        unique = flights.dropDuplicates(["msg_id", "published_at"])
        return unique.select(*(F.col(name).alias(prefix + name) for name in ("msg_id", "published_at", "arr_delay", *LEG_KEY)))

    sent, resent = accepted(lines, "sent_"), accepted(corrections, "new_")
    same_flight = [F.col(f"sent_{name}").eqNullSafe(F.col(f"new_{name}")) for name in LEG_KEY]
    in_time = F.expr(f"new_published_at >= sent_published_at AND new_published_at <= sent_published_at + INTERVAL {within}")
    pairs = sent.join(resent, reduce(and_, same_flight, in_time)).select(
        F.col("sent_msg_id").alias("msg_id"),
        F.col("new_msg_id").alias("correction_id"),
        ((F.unix_micros("new_published_at") - F.unix_micros("sent_published_at")) / 1_000_000).alias("lag_seconds"),
        (F.col("new_arr_delay") - F.col("sent_arr_delay")).alias("delay_change"),
    )
    return pairs.writeStream.outputMode("append").format("parquet").option("path", path)


def stored_legs(spark: SparkSession, root: str) -> DataFrame:
    """The current legs: per leg key, the latest published message over all stored batches."""
    fields = [field for field in FLIGHT_SCHEMA if field.name in (*LEG_KEY, "arr_delay")]
    schema = T.StructType([*fields, T.StructField("published_at", T.TimestampType()), T.StructField("msg_id", T.LongType())])
    return read_keyed_table(spark, root, LEG_KEY, LEG_WINNER, schema).select(*trips.LEG_COLUMNS)


# Result store ---------------------------------------------------------------------


def stream_upsert_results(
    writes: DataFrame,
    root: str,
) -> DataStreamWriter:
    """Merge a stream of result writes into the keyed result tables.

    Each micro-batch is reduced to its winning write per key (latest
    ``written_at``, then highest ``write_id``) and stored as one version; the
    current tables are the winners over all versions, so late, out-of-order or
    repeated writes give the same tables.
    """

    sink = _versioned_sink(
        root,
        prepare=winning_writes,
    )
    return writes.writeStream.outputMode("append").foreachBatch(sink)
