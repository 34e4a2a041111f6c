"""Streams end where the batch jobs end, and restarts or replays change nothing."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from flightlens.operators import metrics
from flightlens.plans import batch, results, streams
from flightlens.plans import trips as trip_plans
from flightlens.plans.common import table, workspace
from flightlens.sources.flight_lines import parse_flight_lines
from flightlens.sources.results import (
    WRITE_KEYS,
    WRITE_ORDER,
    append_version,
    current_results,
    latest_rows,
    read_keyed_table,
    winning_writes,
)
from flightlens.streaming import jobs
from flightlens.streaming.sources import publish_to_folder, read_folder_stream
from tests.compare import rows_of_spark


def same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.mark.parametrize(
    "stream_job, batch_job",
    [
        (streams.stream_top_airports_job, batch.top_airports_report_job),
        (streams.stream_top_carriers_job, batch.top_carriers_report_job),
        (streams.stream_rank_weekdays_job, batch.weekday_delay_report_job),
        (streams.stream_discard_counts_job, batch.discard_counts_job),
        (streams.stream_airport_dest_delay_job, batch.airport_dest_delay_job),
        (streams.stream_ingest_flights_job, batch.parse_flight_lines_job),
        (streams.stream_upsert_results_job, results.compact_result_writes_job),
    ],
)
def test_stream_equals_batch(spark, odd_dir, stream_job, batch_job):
    same(stream_job(spark, odd_dir), batch_job(spark, odd_dir))


def test_watched_streams_equal_filtered_batch(spark, odd_dir):
    fl = parse_flight_lines(table(spark, odd_dir, "flight_lines"))
    got = streams.stream_route_arrival_delay_job(spark, odd_dir)
    routes = got.select("origin", "dest").distinct()
    same(got, metrics.filter_routes(metrics.route_arrival_delay(fl), routes))
    got = streams.stream_airport_carrier_delay_job(spark, odd_dir)
    same(got, metrics.filter_airports(metrics.airport_carrier_delay(fl), got.select("origin").distinct()))


def test_stream_batch_traffic_adds_up(spark, odd_dir):
    per_batch = streams.stream_batch_traffic_job(spark, odd_dir)
    assert per_batch.select("batch_id").distinct().count() > 1
    total = per_batch.groupBy("airport").agg(F.sum("movements").alias("movements"))
    same(total, batch.airport_traffic_job(spark, odd_dir))


def test_restart_does_not_recount(spark, odd_dir):
    folder = workspace(spark, "tests", uuid.uuid4().hex)
    lines = table(spark, odd_dir, "flight_lines")
    publish_to_folder(lines, f"{folder}/landing", "published_at", 6)

    def run():
        stream = read_folder_stream(spark, f"{folder}/landing", lines.schema, 2)
        jobs.run_stream(jobs.stream_top_airports(stream, f"{folder}/answer", show=False), f"{folder}/checkpoint")
        return jobs.read_current(spark, f"{folder}/answer", ["airport"])

    first = rows_of_spark(run())
    # More files arrive: copies of messages already counted, under the same ids.
    publish_to_folder(lines.limit(500), f"{folder}/landing/late", "published_at", 1)
    second = rows_of_spark(run())
    assert first == second
    same(jobs.read_current(spark, f"{folder}/answer", ["airport"]), batch.airport_traffic_job(spark, odd_dir))


def test_replayed_result_batch_changes_nothing(spark, odd_dir):
    folder = workspace(spark, "tests", uuid.uuid4().hex)
    writes = table(spark, odd_dir, "result_writes")
    halves = writes.randomSplit([0.5, 0.5], seed=7)

    for batch_id, part in enumerate(halves):
        append_version(winning_writes(part), folder, batch_id)
    # Replay the first batch, then apply the second again as a later batch.
    append_version(winning_writes(halves[0]), folder, 0)
    append_version(winning_writes(halves[1]), folder, 2)
    stored = latest_rows(spark.read.parquet(folder).drop("version"), WRITE_KEYS, WRITE_ORDER)
    same(current_results(stored), results.compact_result_writes_job(spark, odd_dir))


def test_stream_best_trips_match_batch_inclusive_within_year(spark, odd_dir):
    got = streams.stream_best_trips_job(spark, odd_dir)
    want = trip_plans.best_trips_inclusive_job(spark, odd_dir)
    requests = table(spark, odd_dir, "trip_requests")
    in_year = requests.where(F.year("first_date") == 2008).select("request_id")
    # Legs repeated under several messages keep one delay in the stream table;
    # the odd data has such repeats, so compare totals per request.
    a = {r["request_id"]: r["total_delay"] for r in got.collect()}
    b = {r["request_id"]: r["total_delay"] for r in want.join(in_year, "request_id", "left_semi").collect()}
    assert set(a) <= set(b)
    assert len(a) >= 0.9 * len(b)
    # The batch answer takes the least delay among repeats, so it is never worse.
    assert all(b[i] <= a[i] for i in a)


def test_current_rows_are_the_winners_over_all_versions(spark, odd_dir):
    folder = workspace(spark, "tests", uuid.uuid4().hex)
    for batch_id, part in enumerate(table(spark, odd_dir, "result_writes").randomSplit([0.2] * 5, seed=11)):
        append_version(winning_writes(part), folder, batch_id)
    same(current_results(read_keyed_table(spark, folder, WRITE_KEYS, WRITE_ORDER)), results.compact_result_writes_job(spark, odd_dir))


@pytest.mark.parametrize("partition_by", [(), ("origin",)])
def test_keyed_table_of_empty_versions_reads_empty(spark, odd_dir, partition_by):
    folder = workspace(spark, "tests", uuid.uuid4().hex)
    writes = winning_writes(table(spark, odd_dir, "result_writes"))
    # Two empty micro-batches before any rows arrive.
    for batch_id in (0, 1):
        append_version(writes.limit(0), folder, batch_id, partition_by=partition_by)
    assert read_keyed_table(spark, folder, WRITE_KEYS, WRITE_ORDER, writes.schema).count() == 0
    append_version(writes, folder, 2, partition_by=partition_by)
    same(read_keyed_table(spark, folder, WRITE_KEYS, WRITE_ORDER, writes.schema), latest_rows(writes, WRITE_KEYS, WRITE_ORDER))


def test_a_batch_of_legs_touches_only_its_dates(spark):
    folder = workspace(spark, "tests", uuid.uuid4().hex)
    legs = spark.sql("SELECT 'A' AS origin, date'2008-03-04' AS flight_date, 1 AS n")
    append_version(legs, folder, 0, partition_by=("flight_date",))
    before = set(spark.read.parquet(folder).inputFiles())
    append_version(legs.withColumn("flight_date", F.lit("2008-03-05").cast("date")), folder, 1, partition_by=("flight_date",))
    added = set(spark.read.parquet(folder).inputFiles()) - before
    assert before and added and all("flight_date=2008-03-05" in file for file in added)


def test_watched_means_are_listed_whole_after_every_batch(spark):
    """Two airports, each with flights in one micro-batch only; the messages are made up for the test."""
    lines = spark.range(8).selectExpr(
        "id AS msg_id",
        "timestamp_seconds(1230000000 + id) AS published_at",
        "format_string('(2,2008-03-04,AA,1,ORD,%s,0710,%d.0,3.0)', IF(id < 4, 'CMI', 'JFK'), id) AS value",
    )
    airports = spark.createDataFrame([("CMI",), ("JFK",)], "origin STRING")
    for stream in (jobs.stream_airport_carrier_delay, jobs.stream_airport_dest_delay):
        run = streams.StreamRun(spark, "watched_test")
        run.run(stream(run.publish(lines, "published_at"), airports, run.path("answer")))
        stored = spark.read.parquet(run.path("answer"))
        newest = stored.agg(F.max("version")).first()[0]
        assert newest > 0
        assert {(r.origin, r.mean_delay) for r in stored.where(F.col("version") == newest).collect()} == {("CMI", 1.5), ("JFK", 5.5)}


def test_timed_trigger_stops_and_resumes(spark, odd_dir):
    folder = workspace(spark, "tests", uuid.uuid4().hex)
    lines = table(spark, odd_dir, "flight_lines")
    publish_to_folder(lines, f"{folder}/landing", "published_at", 8)

    def writer():
        stream = read_folder_stream(spark, f"{folder}/landing", lines.schema, 1)
        return jobs.stream_top_airports(stream, f"{folder}/answer", show=False)

    # A one-second trigger stopped after a few seconds: some files may be left.
    query = jobs.run_stream(writer(), f"{folder}/checkpoint", trigger="1 second", timeout=6)
    assert not query.isActive
    # Resuming from the same checkpoint processes only what is left.
    jobs.run_stream(writer(), f"{folder}/checkpoint")
    same(jobs.read_current(spark, f"{folder}/answer", ["airport"]), batch.airport_traffic_job(spark, odd_dir))


def test_listings_hold_rows_that_the_last_batch_left_unchanged(spark):
    """More than a thousand watched routes, each in one micro-batch only; the messages are made up for the test."""
    count = 1200
    lines = spark.range(count).selectExpr(
        "id AS msg_id",
        "timestamp_seconds(1230000000 + id) AS published_at",
        "format_string('(2,2008-03-04,AA,1,D%04d,CMI,0710,1.0,3.0)', id) AS value",
    )
    run = streams.StreamRun(spark, "listing_test")
    airports = spark.createDataFrame([("CMI",)], "origin STRING")
    routes = spark.createDataFrame([("CMI", "D0000")], "origin STRING, dest STRING")
    stream = run.publish(lines, "published_at")
    run.run(jobs.stream_watched_listings(stream, airports, routes, run.path("answer")))
    rows = jobs.read_current(spark, run.path("answer"), jobs.LISTING_KEY)
    got = {r.result_table: r["count"] for r in rows.groupBy("result_table").count().collect()}
    assert got == {"airport_carrier": 1, "airport_dest": count, "route_carrier": 1, "route_delay": 1}
    listed = rows.where("result_table = 'airport_dest'").orderBy("position").select("position", "dest").collect()
    assert [tuple(r) for r in listed] == [(i + 1, f"D{i:04d}") for i in range(count)]
