"""Streaming jobs run to completion over the published messages.

Each job publishes its input table into a fresh watched folder (files of
bounded size, each one slice of publish time), runs the stream over it until all
files are processed, in a few micro-batches, and returns the answer the stream
keeps. Checkpoints live next to the stored answer, so running the same writer
again resumes instead of recounting.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import rankings, trips
from flightlens.plans.common import table, watched_airports, watched_routes, workspace
from flightlens.sources.results import WRITE_KEYS, WRITE_ORDER, current_results, read_keyed_table
from flightlens.streaming import jobs
from flightlens.streaming.sources import publish_in_order, publish_to_folder, read_folder_stream

# A published table has at least so many files, and more once a file would hold more rows than this.
LEAST_FILES = 8
ROWS_PER_FILE = 1_000_000
MICRO_BATCHES = 4
TOP_K = 10


class StreamRun:
    """A fresh folder for one run of a streaming job: watched input, checkpoints and stored answers."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = workspace(spark, "streams", job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def publish(self, df: DataFrame, order_by: str, name: str = "landing", deliver=publish_to_folder) -> DataFrame:
        """Publish ``df`` to a watched folder and return the stream reading it."""
        # Spark counts the rows of a Parquet table from the files' footers.
        files = max(LEAST_FILES, math.ceil(df.count() / ROWS_PER_FILE))
        deliver(df, self.path(name), order_by, files)
        return read_folder_stream(self.spark, self.path(name), df.schema, math.ceil(files / MICRO_BATCHES))

    def run(self, writer, name: str = "answer") -> None:
        jobs.run_stream(writer, self.path(f"checkpoints/{name}"))


def _lines(run: StreamRun, data_dir: str) -> DataFrame:
    return run.publish(table(run.spark, data_dir, "flight_lines"), "published_at")


def stream_top_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "top_airports")
    writer = jobs.stream_top_airports(
        _lines(run, data_dir),
        run.path("answer"),
        TOP_K,
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), ["airport"])
    return rankings.top_k(current, [F.desc("movements"), F.asc("airport")], TOP_K).select("rank", "airport", "movements")


def stream_top_carriers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "top_carriers")
    writer = jobs.stream_top_carriers(
        _lines(run, data_dir),
        run.path("answer"),
        TOP_K,
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), ["carrier"])
    return rankings.top_k(current, [F.asc("mean_delay"), F.asc("carrier")], TOP_K).select("rank", "carrier", "mean_delay")


def stream_rank_weekdays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "rank_weekdays")
    run.run(jobs.stream_rank_weekdays(_lines(run, data_dir), run.path("answer")))
    current = jobs.read_current(spark, run.path("answer"), ["day_of_week"])
    ranked = rankings.rank_all(current, [F.asc("mean_delay"), F.asc("day_of_week")])
    return ranked.select("rank", "day_of_week", "mean_delay", "flights")


def stream_discard_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "discard_counts")
    writer = jobs.stream_discard_counts(
        _lines(run, data_dir),
        run.path("answer"),
    )
    run.run(writer)
    return jobs.read_current(spark, run.path("answer"), ["question"]).select("question", "rejected", "skipped", "kept")


def stream_airport_carrier_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "airport_carrier_delay")
    airports = watched_airports(table(spark, data_dir, "watchlists"), "stream_airports")
    writer = jobs.stream_airport_carrier_delay(
        _lines(run, data_dir),
        airports,
        run.path("answer"),
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), ["origin", "carrier"])
    return current.select("origin", "carrier", "mean_delay", "flights").orderBy("origin", "carrier")


def stream_airport_dest_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "airport_dest_delay")
    airports = watched_airports(table(spark, data_dir, "watchlists"), "stream_airports")
    writer = jobs.stream_airport_dest_delay(
        _lines(run, data_dir),
        airports,
        run.path("answer"),
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), ["origin", "dest"])
    return current.select("origin", "dest", "mean_delay", "flights")


def stream_route_carrier_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "route_carrier_delay")
    routes = watched_routes(table(spark, data_dir, "watchlists"), "stream_routes")
    writer = jobs.stream_route_carrier_delay(
        _lines(run, data_dir),
        routes,
        run.path("answer"),
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), ["origin", "dest", "carrier"])
    return current.select("origin", "dest", "carrier", "mean_delay", "flights")


def stream_route_arrival_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "route_arrival_delay")
    routes = watched_routes(table(spark, data_dir, "watchlists"), "stream_routes")
    writer = jobs.stream_route_arrival_delay(
        _lines(run, data_dir),
        routes,
        run.path("answer"),
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), ["origin", "dest"])
    return current.select("origin", "dest", "mean_delay", "flights")


def stream_watched_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete listing of the watched airports' and routes' running means after the last micro-batch."""
    run = StreamRun(spark, "watched_listings")
    watchlists = table(spark, data_dir, "watchlists")
    writer = jobs.stream_watched_listings(
        _lines(run, data_dir),
        watched_airports(watchlists, "stream_airports"),
        watched_routes(watchlists, "stream_routes"),
        run.path("answer"),
    )
    run.run(writer)
    current = jobs.read_current(spark, run.path("answer"), jobs.LISTING_KEY)
    return current.select(
        F.col("result_table").alias("listing"), "position", "origin", "dest", "carrier", "mean_delay", "flights"
    )


def stream_corrected_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per flight after all messages and corrections; rejected ones are quarantined."""
    run = StreamRun(spark, "corrected_flights")
    lines = _lines(run, data_dir)
    corrections = run.publish(table(spark, data_dir, "flight_corrections"), "published_at", "corrections")
    run.run(jobs.stream_corrected_flights(lines, corrections, run.path("answer")))
    run.run(jobs.stream_quarantine(lines, run.path("quarantine/lines")), "rejected_lines")
    run.run(jobs.stream_quarantine(corrections, run.path("quarantine/corrections")), "rejected_corrections")
    current = jobs.read_current(spark, run.path("answer"), jobs.LEG_KEY)
    return current.select(*jobs.LEG_KEY, "day_of_week", "dep_delay", "arr_delay", "published_at", "messages")


def correction_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each flight message its corrections came, and by how much they changed the delay."""
    run = StreamRun(spark, "correction_lag")
    lines, corrections = (
        run.publish(table(spark, data_dir, name), "published_at", name, publish_in_order) for name in ("flight_lines", "flight_corrections")
    )
    run.run(jobs.stream_correction_lag(lines, corrections, run.path("answer")))
    return spark.read.schema("msg_id long, correction_id long, lag_seconds double, delay_change double").parquet(run.path("answer"))


def stream_batch_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "batch_traffic")
    run.run(jobs.stream_batch_traffic(_lines(run, data_dir), run.path("answer")))
    # A replayed micro-batch adds its counts a second time; they are equal rows.
    return spark.read.parquet(run.path("answer")).select("batch_id", "airport", "movements").distinct()


def stream_ingest_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "ingest_flights")
    lines = _lines(run, data_dir)
    run.run(jobs.stream_ingest_flights(lines, run.path("flights")), "flights")
    run.run(jobs.stream_quarantine(lines, run.path("quarantine")), "quarantine")
    return spark.read.parquet(run.path("flights"))


def _stream_legs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    run = StreamRun(spark, "candidate_legs")
    requests = trips.clean_trip_requests(table(spark, data_dir, "trip_requests"))
    writer = jobs.stream_candidate_legs(
        _lines(run, data_dir),
        requests,
        run.path("legs"),
    )
    run.run(writer)
    return jobs.stored_legs(spark, run.path("legs")), requests


def stream_candidate_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_legs(spark, data_dir)[0]


def stream_best_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    legs, requests = _stream_legs(spark, data_dir)
    return trips.best_trips(legs, requests, noon="inclusive")


def lookup_best_leg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    legs, _ = _stream_legs(spark, data_dir)
    morning = trips.morning_legs(legs, "BOS", "ATL", "2008-04-03", noon="inclusive")
    return trips.least_leg(morning)


def stream_upsert_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun(spark, "upsert_results")
    writes = run.publish(table(spark, data_dir, "result_writes"), "written_at")
    run.run(jobs.stream_upsert_results(writes, run.path("results")))
    winners = read_keyed_table(spark, run.path("results"), WRITE_KEYS, WRITE_ORDER)
    return current_results(winners)
