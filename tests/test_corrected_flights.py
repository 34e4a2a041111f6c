"""Corrections replace a flight's values whatever the order of arrival; all messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from flightlens.plans.common import table
from flightlens.plans.streams import StreamRun, stream_corrected_flights_job
from flightlens.sources.flight_lines import parse_flight_lines
from flightlens.streaming import jobs

SCHEMA = "msg_id BIGINT, published_at TIMESTAMP, value STRING"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2009, 1, 1, 12, minute)


def line(num: int, delay: str, carrier: str = "AA") -> str:
    return f"(2,2008-03-04,{carrier},{num},ORD,CMI,0710,-2.0,{delay})"


def test_the_latest_message_decides(spark):
    sent = [
        (1, at(0), line(1, "5.0")),
        (1, at(0), line(1, "5.0")),
        (2, at(5), line(2, "7.0")),
        (3, at(9), line(3, "1.0")),
        (4, at(9), line(3, "2.0")),
        (5, at(1), "(no flight)"),
        (6, at(1), line(6, "4.0", carrier="")),
    ]
    resent = [
        (1, at(3), line(1, "")),
        (2, at(5), line(2, "8.0")),
        (3, at(4), line(3, "9.0")),
        (4, at(4), line(4, "3.0")),
        (5, at(8), line(1, "x")),
        (6, at(2), line(6, "6.0", carrier="")),
    ]
    run = StreamRun(spark, "corrected_test")
    lines = run.publish(spark.createDataFrame(sent, SCHEMA), "published_at")
    corrections = run.publish(spark.createDataFrame(resent, SCHEMA), "msg_id", "corrections")
    writer = jobs.stream_corrected_flights(lines, corrections, run.path("answer"))
    run.run(writer)
    run.run(writer)  # resumes after all messages and changes nothing
    rows = jobs.read_current(spark, run.path("answer"), jobs.LEG_KEY).collect()
    assert {r.flight_num: (r.arr_delay, r.messages) for r in rows} == {
        1: (None, 2),
        2: (8.0, 2),
        3: (2.0, 3),
        4: (3.0, 1),
        6: (6.0, 2),
    }


def test_every_accepted_message_counts_once(spark, odd_dir):
    got = stream_corrected_flights_job(spark, odd_dir)
    accepted = sum(parse_flight_lines(table(spark, odd_dir, name)).count() for name in ("flight_lines", "flight_corrections"))
    assert got.groupBy().sum("messages").first()[0] == accepted
    assert got.select(*jobs.LEG_KEY).distinct().count() == got.count()
