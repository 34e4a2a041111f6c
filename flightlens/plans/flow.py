"""The whole batch run: from the raw archives to reports and result tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import metrics, trips
from flightlens.plans import batch
from flightlens.plans.common import table, watched_airports, watched_routes, workspace
from flightlens.plans.ingest import clean_ontime_archives_job
from flightlens.sources.results import RESULT_KEYS, load_results
from flightlens.sources.text_formats import write_report

# The questions whose answers also fill a keyed result table.
RESULT_TABLES = {
    "airport_carrier_results": "airport_carrier",
    "airport_dest_results": "airport_dest",
    "route_carrier_results": "route_carrier",
    "route_delay_results": "route_delay",
}
ANSWER_COLUMNS = """
question rank airport origin dest carrier day_of_week movements mean_delay flights request_id
first_carrier first_flight_num first_dep_time first_delay
second_carrier second_flight_num second_dep_time second_delay total_delay
""".split()


def batch_answers(flights: DataFrame, watchlists: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """The answers to the eight batch questions over one flights table."""
    at_airports = metrics.filter_airports(flights, watched_airports(watchlists, "batch_airports"))
    on_routes = metrics.filter_routes(flights, watched_routes(watchlists, "batch_routes"))
    return {
        "top_airports_report": batch.top_airports(flights),
        "top_carriers_report": batch.top_carriers(flights),
        "weekday_delay_report": batch.rank_weekdays(flights),
        "airport_carrier_results": batch.top_carriers_by_airport(at_airports),
        "airport_dest_results": batch.top_dests_by_airport(at_airports),
        "route_carrier_results": batch.top_carriers_by_route(on_routes),
        "route_delay_results": metrics.route_arrival_delay(on_routes),
        "best_trips_batch": trips.best_trips(trips.flight_legs(flights), requests, noon="strict"),
    }


def run_batch_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the flights from the archives, answer all questions, write reports and load result tables.

    Returns the rows of all answers under one header; columns that an answer lacks are null.
    """
    flights = clean_ontime_archives_job(spark, data_dir)
    requests = trips.clean_trip_requests(table(spark, data_dir, "trip_requests"))
    out = workspace(spark, "batch_flow")
    answers = []
    for question, answer in batch_answers(flights, table(spark, data_dir, "watchlists"), requests).items():
        answer.write.parquet(f"{out}/answers/{question}")
        stored = spark.read.schema(answer.schema).parquet(f"{out}/answers/{question}")
        write_report(stored, f"{out}/reports/{question}")
        if question in RESULT_TABLES:
            name = RESULT_TABLES[question]
            load_results(stored, f"{out}/results/{name}", RESULT_KEYS[name])
        answers.append(stored.withColumn("question", F.lit(question)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers).select(*ANSWER_COLUMNS)
