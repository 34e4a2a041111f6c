"""The physical plans have the shape the jobs are designed for.

Checked on the executed plan text: no Python evaluation outside the archive
reader, no pairing of all flights in the trip jobs, partial aggregation before
every shuffle of an aggregate, pruned scans and partition pruning.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.operators import metrics
from flightlens.plans import batch, trips
from flightlens.sources.flight_lines import parse_flight_lines
from flightlens.sources.ontime import clean_ontime_records, raw_record_rejects
from flightlens.sources.text_formats import read_flights, write_flights


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job",
    [
        batch.top_carriers_by_route_job,
        batch.discard_counts_job,
        batch.redelivered_flights_job,
        trips.best_trips_batch_job,
        trips.best_trips_all_job,
        trips.best_legs_job,
    ],
)
def test_no_python_and_no_pairing(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in PAIRING_NODES), text


@pytest.mark.parametrize("job", [trips.best_trips_inclusive_job, trips.best_trips_all_job])
def test_trips_reduce_legs_before_joining(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    # The best leg per key is a partial then final min over a struct, below the joins.
    assert "partial_min(struct(" in text


def test_aggregates_combine_before_the_shuffle(spark, small_dir):
    for df in (
        batch.airport_traffic_job(spark, small_dir),
        batch.route_carrier_delay_job(spark, small_dir),
        batch.carrier_arrival_delay_job(spark, small_dir),
    ):
        text = plan_of(df)
        assert "partial_count" in text or "partial_avg" in text, text


def test_message_scan_reads_two_columns(spark, small_dir):
    text = plan_of(batch.airport_traffic_job(spark, small_dir))
    assert "ReadSchema: struct<msg_id:bigint,value:string>" in text, text


@pytest.mark.parametrize("pick", [clean_ontime_records, raw_record_rejects])
def test_records_are_picked_before_the_shuffle(spark, small_dir, pick):
    text = plan_of(pick(spark.read.parquet(f"{small_dir}/ontime_raw.parquet")))
    assert text.index("Exchange hashpartitioning(source_file") < text.rindex("null(reason"), text


def test_year_filter_prunes_stored_partitions(spark, small_dir, tmp_path):
    stored_path = str(tmp_path / "flights")
    write_flights(parse_flight_lines(spark.read.parquet(f"{small_dir}/flight_lines.parquet")), stored_path)
    stored = read_flights(spark, stored_path)
    kept = metrics.flights_in_year(stored, 2008)
    text = plan_of(kept)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text, text
    assert kept.count() == stored.where("year(flight_date) = 2008").count()


def test_hot_group_of_copies_is_combined_before_the_shuffle(spark):
    # Made-up messages: a third of all rows are copies of one message.
    ids = spark.range(30_000).repartition(8)
    hot = F.col("id") % 3 == 0
    lines = ids.select(
        F.when(hot, F.lit(7)).otherwise(F.col("id") + 100).alias("msg_id"),
        F.when(hot, F.lit("(2,2008-03-04,AA,1,ORD,CMI,0800,1.0,2.0)"))
        .otherwise(F.format_string("(2,2008-03-04,AA,%d,ORD,CMI,0800,1.0,2.0)", F.col("id")))
        .alias("value"),
    )
    traffic = metrics.airport_traffic(parse_flight_lines(lines))
    text = plan_of(traffic)
    # The copies are reduced inside each task (partial first) before the msg_id shuffle.
    assert "partial_first(" in text and "hashpartitioning(msg_id" in text, text
    counts = {r.airport: r.movements for r in traffic.collect()}
    assert counts == {"ORD": 20_001, "CMI": 20_001}
