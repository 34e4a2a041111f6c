"""Two-leg trip jobs over the parsed flights and the trip requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import trips
from flightlens.plans.common import flights, table, workspace
from flightlens.sources.text_formats import write_report

# The standing trip the single-trip jobs answer: CMI -> ORD -> LAX, 4 and 6 March 2008.
STANDING_TRIP = ("CMI", "ORD", "LAX", date(2008, 3, 4), date(2008, 3, 6))
# The batch trip list as sets of airports: first-leg origins, hubs and final destinations.
BATCH_ORIGINS = ["CMI", "JAX", "SLC", "LAX", "DFW"]
BATCH_HUBS = ["ORD", "DFW", "BFL", "SFO"]
BATCH_DESTS = ["LAX", "CRP", "PHX", "DFW", "JFK"]


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.flight_legs(flights(spark, data_dir))


def flight_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete flight as a labelled leg."""
    return legs(spark, data_dir)


def morning_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x, y, _, d1, _ = STANDING_TRIP
    return trips.morning_legs(legs(spark, data_dir), x, y, d1).select(
        "msg_id", *trips.LEG_COLUMNS
    )


def afternoon_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, y, z, _, d2 = STANDING_TRIP
    return trips.afternoon_legs(legs(spark, data_dir), y, z, d2).select(
        "msg_id", *trips.LEG_COLUMNS
    )


def candidate_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that could serve any trip of the batch list."""
    out = trips.candidate_legs(legs(spark, data_dir), BATCH_ORIGINS, BATCH_HUBS, BATCH_DESTS)
    return out.select("msg_id", "half", *trips.LEG_COLUMNS)


def best_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-delay leg per route, date and half-day."""
    return trips.best_legs(legs(spark, data_dir)).select(
        "origin", "dest", "flight_date", "half", "dep_time", "carrier", "flight_num", "arr_delay"
    )


def connect_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled itineraries of the standing trip."""
    x, y, z, d1, d2 = STANDING_TRIP
    all_legs = legs(spark, data_dir)
    return trips.connect_legs(trips.morning_legs(all_legs, x, y, d1), trips.afternoon_legs(all_legs, y, z, d2))


def best_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best itinerary of the standing trip."""
    x, y, z, d1, d2 = STANDING_TRIP
    return trips.best_trip(legs(spark, data_dir), x, y, z, d1, d2)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trip_requests(table(spark, data_dir, "trip_requests"))


def best_trips_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best itinerary per trip request (12:00 fits neither leg), written as a report."""
    answers = trips.best_trips(legs(spark, data_dir), _requests(spark, data_dir), noon="strict")
    path = workspace(spark, "reports", "best_trips")
    write_report(answers, path, mode="overwrite")
    return spark.read.schema(answers.schema).option("sep", "\t").option("header", "true").csv(path)


def best_trips_inclusive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best itinerary per trip request, 12:00 fitting either leg."""
    return trips.best_trips(legs(spark, data_dir), _requests(spark, data_dir), noon="inclusive")


def best_trips_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best itinerary for every origin, hub, destination and first date, legs two days apart."""
    return trips.best_trips_all(legs(spark, data_dir), gap_days=2, noon="strict")
