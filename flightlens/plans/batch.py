"""Batch questions over the flights parsed from the published messages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import metrics, quality, rankings, sketch
from flightlens.plans.common import flights, table, watched_airports, watched_routes, workspace
from flightlens.sources.flight_lines import (
    accepted_messages,
    flight_line_rejects,
    flights_from_line_files,
    line_file_rejects,
    line_outcomes,
    message_outcomes,
    rejected_messages,
)
from flightlens.sources.results import load_results, lookup_results
from flightlens.sources.text_formats import key_value_report, read_report, write_flights, write_report
from flightlens.schema import FLIGHT_FIELDS

TOP_K = 10


# Parsing and quality ---------------------------------------------------------


def parse_flight_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the messages into the typed flights table and quarantine the rejects.

    Stores the flights partitioned by year and the rejected lines with their
    reason, then returns the stored flights.
    """
    out = workspace(spark, "flights_from_lines")
    # Both outputs come from one parse; the persisted outcomes are recomputed
    # from the messages if an executor holding them is lost.
    outcomes = message_outcomes(table(spark, data_dir, "flight_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_messages(outcomes)
        write_flights(accepted, f"{out}/flights", mode="overwrite")
        rejected_messages(outcomes).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        outcomes.unpersist()
    return spark.read.schema(accepted.schema).parquet(f"{out}/flights").select("msg_id", *FLIGHT_FIELDS)


def read_flight_line_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages as text files of lines, then load the flights from these files.

    A line break inside a message ends its line, so each piece is judged on its
    own. Rejected lines go to the quarantine with their reason.
    """
    out = workspace(spark, "line_files")
    messages = table(spark, data_dir, "flight_lines").dropDuplicates(["msg_id"])
    messages.select(F.coalesce("value", F.lit("")).alias("value")).write.text(f"{out}/lines")
    line_file_rejects(spark, f"{out}/lines").write.parquet(f"{out}/quarantine")
    return flights_from_line_files(spark, f"{out}/lines").select(*FLIGHT_FIELDS)


def flight_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the parser rejects, with the first reason that applies."""
    return flight_line_rejects(table(spark, data_dir, "flight_lines"))


def discard_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, rejected lines and the accepted flights it keeps or skips."""
    return quality.discard_counts(line_outcomes(table(spark, data_dir, "flight_lines")))


def discarded_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, each accepted flight it skips and the first missing field."""
    return quality.discarded_flights(flights(spark, data_dir))


def redelivered_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flights that arrived under more than one message id, with how often and when."""
    outcomes = message_outcomes(table(spark, data_dir, "flight_lines"), keep=("published_at",))
    accepted = outcomes.where(F.col("reason").isNull())
    return quality.redelivered_flights(accepted.select("msg_id", "published_at", *FLIGHT_FIELDS))


def flights_in_year_job(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    """The flights of one year."""
    return metrics.flights_in_year(flights(spark, data_dir), year)


# Aggregates --------------------------------------------------------------------


def airport_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.airport_traffic(flights(spark, data_dir))


def carrier_arrival_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.carrier_arrival_delay(flights(spark, data_dir))


def airport_carrier_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.airport_carrier_delay(flights(spark, data_dir))


def airport_dest_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.airport_dest_delay(flights(spark, data_dir))


def route_carrier_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.route_carrier_delay(flights(spark, data_dir))


def route_arrival_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.route_arrival_delay(flights(spark, data_dir))


def approx_top_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest airports estimated with a bounded-memory sketch."""
    return sketch.approx_top_airports(flights(spark, data_dir), TOP_K)


# Rankings ----------------------------------------------------------------------


def top_carriers_by_airport(fl: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = rankings.top_k_per_group(
        metrics.airport_carrier_delay(fl), ["origin"], [F.col("mean_delay"), F.col("carrier")], k
    )
    return ranked.select("origin", "rank", "carrier", "mean_delay")


def top_dests_by_airport(fl: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = rankings.top_k_per_group(
        metrics.airport_dest_delay(fl), ["origin"], [F.col("mean_delay"), F.col("dest")], k
    )
    return ranked.select("origin", "rank", "dest", "mean_delay")


def top_carriers_by_route(fl: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = rankings.top_k_per_group(
        metrics.route_carrier_delay(fl), ["origin", "dest"], [F.col("mean_delay"), F.col("carrier")], k
    )
    return ranked.select("origin", "dest", "rank", "carrier", "mean_delay")


def top_carriers_by_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_carriers_by_airport(flights(spark, data_dir))


def top_dests_by_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_dests_by_airport(flights(spark, data_dir))


def top_carriers_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_carriers_by_route(flights(spark, data_dir))


def top_airports(fl: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = rankings.top_k(metrics.airport_traffic(fl), [F.desc("movements"), F.asc("airport")], k)
    return ranked.select("rank", "airport", "movements")


def top_carriers(fl: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = rankings.top_k(metrics.carrier_arrival_delay(fl), [F.asc("mean_delay"), F.asc("carrier")], k)
    return ranked.select("rank", "carrier", "mean_delay")


def rank_weekdays(fl: DataFrame) -> DataFrame:
    ranked = rankings.rank_all(metrics.weekday_arrival_delay(fl), [F.asc("mean_delay"), F.asc("day_of_week")])
    return ranked.select("rank", "day_of_week", "mean_delay", "flights")


def _report(spark: SparkSession, df: DataFrame, name: str, schema: str) -> DataFrame:
    """Write ``df`` as a tab-separated report folder and return the report as read back."""
    path = workspace(spark, "reports", name)
    write_report(df, path, mode="overwrite")
    return read_report(spark, path, schema)


def top_airports_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airports, written as a report."""
    return _report(spark, top_airports(flights(spark, data_dir)), "top_airports", "rank INT, airport STRING, movements BIGINT")


def top_carriers_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten carriers with the lowest mean arrival delay, written as a report."""
    return _report(spark, top_carriers(flights(spark, data_dir)), "top_carriers", "rank INT, carrier STRING, mean_delay DOUBLE")


def weekday_delay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the week by mean arrival delay, written as a report."""
    return _report(
        spark,
        rank_weekdays(flights(spark, data_dir)),
        "weekday_delay",
        "rank INT, day_of_week INT, mean_delay DOUBLE, flights BIGINT",
    )


def export_route_delay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route mean arrival delay as a ``origin_dest`` key and value report, read back."""
    report = key_value_report(metrics.route_arrival_delay(flights(spark, data_dir)), ["origin", "dest"], "mean_delay")
    back = _report(spark, report, "route_delay", "key STRING, value DOUBLE")
    return back.select(F.col("key").alias("route_key"), F.col("value").alias("mean_delay"))


# Watched results loaded into keyed tables ---------------------------------------------


def _load_and_report(spark: SparkSession, ranked: DataFrame, name: str, keys: list[str]) -> DataFrame:
    root = workspace(spark, "results", name)
    load_results(ranked, root, keys, mode="overwrite")
    current = lookup_results(spark, root, keys, ranked.schema)
    write_report(current, workspace(spark, "reports", name), mode="overwrite")
    return current


def airport_carrier_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ten carriers per batch-watched airport, loaded into a table keyed by origin and carrier."""
    fl = metrics.filter_airports(flights(spark, data_dir), watched_airports(table(spark, data_dir, "watchlists"), "batch_airports"))
    out = _load_and_report(spark, top_carriers_by_airport(fl), "airport_carrier", ["origin", "carrier"])
    return out.select("origin", "rank", "carrier", "mean_delay")


def airport_dest_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ten destinations per batch-watched airport, loaded into a table keyed by origin and dest."""
    fl = metrics.filter_airports(flights(spark, data_dir), watched_airports(table(spark, data_dir, "watchlists"), "batch_airports"))
    out = _load_and_report(spark, top_dests_by_airport(fl), "airport_dest", ["origin", "dest"])
    return out.select("origin", "rank", "dest", "mean_delay")


def route_carrier_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ten carriers per batch-watched route, keyed by origin, dest and carrier."""
    fl = metrics.filter_routes(flights(spark, data_dir), watched_routes(table(spark, data_dir, "watchlists"), "batch_routes"))
    out = _load_and_report(spark, top_carriers_by_route(fl), "route_carrier", ["origin", "dest", "carrier"])
    return out.select("origin", "dest", "rank", "carrier", "mean_delay")


def route_delay_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per batch-watched route, keyed by origin and dest."""
    fl = metrics.filter_routes(flights(spark, data_dir), watched_routes(table(spark, data_dir, "watchlists"), "batch_routes"))
    out = _load_and_report(spark, metrics.route_arrival_delay(fl), "route_delay", ["origin", "dest"])
    return out.select("origin", "dest", "mean_delay", "flights")
