"""The whole batch run answers all questions over the flights of the archives."""

from __future__ import annotations

from flightlens.plans import flow
from flightlens.plans.common import newest_output
from flightlens.sources.flight_lines import parse_flight_lines


def test_answers_of_the_batch_run(spark, small_dir):
    rows = flow.run_batch_flow_job(spark, small_dir).collect()
    flights = spark.read.parquet(newest_output(spark, "flights_from_archives", name="flights")).toPandas()
    ends = flights.dropna(subset=["origin", "dest"])
    movements = ends.origin.value_counts().add(ends.dest.value_counts(), fill_value=0)
    top = sorted(((-int(n), airport) for airport, n in movements.items()))[:10]
    assert [(-r.movements, r.airport) for r in sorted(rows, key=lambda r: r["rank"] or 0) if r.question == "top_airports_report"] == top
    days = flights.dropna(subset=["day_of_week", "arr_delay"]).groupby("day_of_week").arr_delay.mean()
    assert {r.day_of_week: round(r.mean_delay, 6) for r in rows if r.question == "weekday_delay_report"} == days.round(6).to_dict()
    assert newest_output(spark, "batch_flow", name="results/airport_carrier")


def test_questions_without_flights_have_no_rows(spark, small_dir):
    no_flights = parse_flight_lines(spark.createDataFrame([], "msg_id BIGINT, value STRING"))
    watchlists = spark.createDataFrame([], "list_name STRING, origin STRING, dest STRING")
    requests = spark.createDataFrame(
        [], "request_id BIGINT, origin STRING, hub STRING, dest STRING, first_date DATE, second_date DATE"
    )
    assert all(answer.isEmpty() for answer in flow.batch_answers(no_flights, watchlists, requests).values())
