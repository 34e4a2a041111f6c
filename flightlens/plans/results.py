"""Jobs over the result store: compaction of the write log and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from flightlens.operators.metrics import filter_airports, filter_routes, keyed_means
from flightlens.operators.quality import compare_results
from flightlens.plans.common import flights, table, watched_airports, watched_routes, workspace
from flightlens.sources.results import compact_result_writes, write_result_tables

RESULT_COLUMNS = ["result_table", "origin", "dest", "carrier", "mean_delay"]


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_result_writes(table(spark, data_dir, "result_writes"))


def compact_result_writes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current result tables from the write log, stored per table and sorted by origin."""
    path = workspace(spark, "result_store")
    current = _current(spark, data_dir)
    write_result_tables(current, path, mode="overwrite")
    stored = spark.read.schema(current.schema).parquet(path)
    return stored.select("result_table", "origin", "dest", "carrier", "mean_delay", "batch_id", "written_at")


def lookup_results_by_origin_job(spark: SparkSession, data_dir: str, origin: str = "JFK") -> DataFrame:
    """Current carrier results of one airport, in carrier order."""
    rows = _current(spark, data_dir).where(
        (F.col("result_table") == "airport_carrier") & (F.col("origin") == origin)
    )
    # A write without a carrier is listed after the named carriers.
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("origin").orderBy(F.asc_nulls_last("carrier")))
    )
    return ranked.select("rank", "origin", "carrier", "mean_delay")


def watched_airport_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current per-airport results of the airports on the stream watchlist."""
    rows = _current(spark, data_dir).where(F.col("result_table").isin("airport_carrier", "airport_dest"))
    watched = watched_airports(table(spark, data_dir, "watchlists"), "stream_airports")
    return filter_airports(rows, watched).select(*RESULT_COLUMNS)


def watched_route_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current per-route results of the routes on the stream watchlist."""
    rows = _current(spark, data_dir).where(F.col("result_table").isin("route_carrier", "route_delay"))
    watched = watched_routes(table(spark, data_dir, "watchlists"), "stream_routes")
    return filter_routes(rows, watched).select(*RESULT_COLUMNS)


def check_result_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored results beside the means of all flights, to find wrong, stale and missing entries."""
    return compare_results(_current(spark, data_dir), keyed_means(flights(spark, data_dir)))
