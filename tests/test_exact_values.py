"""Values at the edge of what parsers and files keep; all lines are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flightlens.plans.batch import parse_flight_lines_job, route_delay_results_job
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.sources.flight_lines import flight_line_rejects, parse_flight_lines
from flightlens.sources.text_formats import read_flight_csv, read_report, write_flight_csv, write_flights, write_report

LINES = "msg_id long, topic string, published_at timestamp, value string"


def messages(spark, values):
    return spark.createDataFrame([(i, "flights", datetime(2008, 1, 1), value) for i, value in enumerate(values)], LINES)


def test_infinite_and_broken_numbers_are_rejected(spark):
    lines = messages(spark, ["(2,2008-03-04,MQ,101,ORD,CMI,0710,1e999,1)", "(2\n,2008-03-04,MQ,101,ORD,CMI,0710,1,1)", "(2,2008-03-04,MQ,101,ORD,CMI,0710,1,1)"])
    assert [row.msg_id for row in parse_flight_lines(lines).collect()] == [2]
    assert {row.msg_id: row.reason for row in flight_line_rejects(lines).collect()} == {0: "bad_value", 1: "bad_value"}


def test_filter_comes_before_the_shuffle_and_splits_lines_once(spark, small_dir):
    plan = parse_flight_lines(spark.read.parquet(f"{small_dir}/flight_lines.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert plan.index("Exchange") < plan.rindex("Filter isnull(reason") < plan.index("FileScan")


def test_text_keeps_its_white_space(spark, tmp_path):
    flights = spark.createDataFrame([(2, None, " AA ", 1, "ORD", " ", "0710", 1.0, 2.0)], FLIGHT_SCHEMA)
    write_flight_csv(flights, f"{tmp_path}/csv")
    assert read_flight_csv(spark, f"{tmp_path}/csv").collect() == flights.collect()
    report = spark.createDataFrame([("JFK_ ", 1.5)], "key string, value double")
    write_report(report, f"{tmp_path}/report")
    assert read_report(spark, f"{tmp_path}/report", "key string, value double").collect() == report.collect()


@pytest.mark.parametrize("text", ["A\nA", "A\rA", "\r\n", "%0A", "100 %", "%250D\n", 'a "b", \\ c\t'])
def test_text_with_line_breaks_comes_back(spark, tmp_path, text):
    flights = spark.createDataFrame([(2, None, text, 1, "ORD", "CMI", "0710", 1.0, 2.0)] * 2, FLIGHT_SCHEMA)
    write_flight_csv(flights, f"{tmp_path}/csv")
    assert read_flight_csv(spark, f"{tmp_path}/csv").collect() == flights.collect()
    report = spark.createDataFrame([(text, 1.5), ("x", None)], "key string, value double")
    write_report(report, f"{tmp_path}/report")
    assert sorted(read_report(spark, f"{tmp_path}/report", "key string, value double").collect()) == sorted(report.collect())


def test_files_per_year_follow_the_data(spark, tmp_path):
    row = F.struct(*(F.lit(None).cast(field.dataType).alias(field.name) for field in FLIGHT_SCHEMA if field.name != "flight_date"))
    dates = F.date_add(F.lit("2007-01-01").cast("date"), (F.col("id") % 700).cast("int"))
    flights = spark.range(0, 10_000, 1, 40).select(row.alias("r"), dates.alias("flight_date")).select("r.*", "flight_date")
    write_flights(flights, f"{tmp_path}/flights")
    files = list(tmp_path.glob("flights/year=*/*.parquet"))
    assert 2 <= len(files) <= 4 and spark.read.parquet(f"{tmp_path}/flights").count() == 10_000


def test_jobs_without_any_accepted_row_give_no_rows(spark, tmp_path):
    messages(spark, ["", None, "(,FlightDate,UniqueCarrier,,Dest,Origin,DepTime,,)"]).write.parquet(f"{tmp_path}/flight_lines.parquet")
    watched = spark.createDataFrame([], "entry_id int, list_name string, kind string, origin string, dest string")
    watched.write.parquet(f"{tmp_path}/watchlists.parquet")
    assert parse_flight_lines_job(spark, str(tmp_path)).count() == 0
    assert route_delay_results_job(spark, str(tmp_path)).count() == 0
