"""Hand-written flight messages that pin the null, tie, noon, header and carrier rules.

All messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlens.operators import metrics, quality
from flightlens.sources.flight_lines import flight_line_rejects, line_outcomes, parse_flight_lines

LINES = [
    "(2,2008-03-04,MQ,101,ORD,CMI,0710,-2.0,-14.0)",  # first leg
    "(2,2008-03-04,AA,102,ORD,CMI,0900,0.0,-14.0)",  # ties with it, leaves later
    "(2,2008-03-04,MQ,103,ORD,CMI,1200,4.0,-30.0)",  # exactly noon
    "(4,2008-03-06,AA,201,LAX,ORD,1950,1.0,-24.0)",  # second leg
    "(4,2008-03-06,PA (1),202,LAX,ORD,1200,3.0,-40.0)",  # noon; brackets in the carrier
    "(3,2008-03-05,AA,203,LAX,ORD,1800,5.0,-50.0)",  # better, but on the wrong day
    "(4,2008-03-06,AA,204,LAX,ORD,1500,9.0,)",  # diverted
    "(4,2008-03-06,AA,205,LAX,ORD,,,)",  # cancelled, still traffic
    "(1,2007-12-31,UA,301,LAX,LAX,2400,-2.0,6.0)",  # self-loop, 2400, another year
    "(4,2008-03-06,,401,CMI,ORD,1300,2.0,8.0)",  # no carrier
    "(4,2008-03-06,UA,402,,ORD,1400,6.0,10.0)",  # no destination
    "(,FlightDate,UniqueCarrier,,Dest,Origin,DepTime,,)",  # header: rejected
    "(2,2008-03-04,AA,501,ORD,CMI,0800,x,3.0)",  # bad number: rejected
    "(2,2008-03-04,AA)",  # short line: rejected
    " \t(2,2008-03-04,AA,502,ORD,CMI,0815,1.0,2.0)\r",  # white space around: accepted
    "   ",  # blank: rejected
    None,  # null: rejected
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, v) for i, v in enumerate(LINES)]
    # A repeated message (same id) counts once.
    rows.append((1, LINES[0]))
    return spark.createDataFrame(rows, "msg_id BIGINT, value STRING")


@pytest.fixture(scope="module")
def flights(lines):
    # Leave out the white-space line so the answers below match the plain fixture.
    return parse_flight_lines(lines).where(F.col("msg_id") != 15).cache()


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def test_accepts_and_rejects(lines):
    parsed = parse_flight_lines(lines)
    assert parsed.count() == 12
    reasons = as_dict(flight_line_rejects(lines), ["msg_id"], "reason")
    assert reasons == {12: "bad_value", 13: "bad_value", 14: "shape", 16: "empty", 17: "empty"}
    padded = parsed.where(F.col("msg_id") == 15).first()
    assert padded["carrier"] == "AA" and padded["arr_delay"] == 2.0


def test_text_fields_kept_exactly(flights):
    row = flights.where(F.col("flight_num") == 202).first()
    assert row["carrier"] == "PA (1)"
    row = flights.where(F.col("flight_num") == 301).first()
    assert row["dep_time"] == "2400" and row["flight_date"] == dt.date(2007, 12, 31)


def test_airport_traffic(flights):
    assert as_dict(metrics.airport_traffic(flights), ["airport"], "movements") == {"ORD": 9, "LAX": 7, "CMI": 4}


def test_carrier_delay(flights):
    got = as_dict(metrics.carrier_arrival_delay(flights), ["carrier"], "mean_delay")
    assert got == pytest.approx({"PA (1)": -40.0, "AA": -88 / 3, "MQ": -22.0, "UA": 8.0})


def test_weekday_delay(flights):
    got = as_dict(metrics.weekday_arrival_delay(flights), ["day_of_week"], "mean_delay")
    assert got == pytest.approx({3: -50.0, 2: -58 / 3, 4: -11.5, 1: 6.0})


def test_airport_carrier_delay(flights):
    got = as_dict(metrics.airport_carrier_delay(flights), ["origin", "carrier"], "mean_delay")
    want = {("CMI", "AA"): 0.0, ("CMI", "MQ"): 1.0, ("LAX", "UA"): -2.0, ("ORD", "PA (1)"): 3.0, ("ORD", "AA"): 5.0, ("ORD", "UA"): 6.0}
    assert got == pytest.approx(want)


def test_airport_dest_delay(flights):
    got = as_dict(metrics.airport_dest_delay(flights), ["origin", "dest"], "mean_delay")
    want = {("CMI", "ORD"): 2 / 3, ("LAX", "LAX"): -2.0, ("ORD", "CMI"): 2.0, ("ORD", "LAX"): 4.5}
    assert got == pytest.approx(want)


def test_route_carrier_delay(flights):
    got = as_dict(metrics.route_carrier_delay(flights), ["origin", "dest", "carrier"], "mean_delay")
    want = {
        ("CMI", "ORD", "MQ"): -22.0,
        ("CMI", "ORD", "AA"): -14.0,
        ("LAX", "LAX", "UA"): 6.0,
        ("ORD", "LAX", "PA (1)"): -40.0,
        ("ORD", "LAX", "AA"): -37.0,
    }
    assert got == pytest.approx(want)


def test_route_arrival_delay(flights):
    got = as_dict(metrics.route_arrival_delay(flights), ["origin", "dest"], "mean_delay")
    want = {("CMI", "ORD"): -58 / 3, ("LAX", "LAX"): 6.0, ("ORD", "CMI"): 8.0, ("ORD", "LAX"): -38.0}
    assert got == pytest.approx(want)


def test_skipped_counts(lines):
    outcomes = line_outcomes(lines.where(F.col("msg_id") != 15))
    counts = {r["question"]: r for r in quality.discard_counts(outcomes).collect()}
    skipped = {q: counts[q]["skipped"] for q in counts}
    assert skipped["airport_traffic"] == 1
    assert skipped["carrier_delay"] == 3
    assert skipped["weekday_delay"] == 2
    assert skipped["airport_carrier"] == 2
    assert skipped["airport_dest"] == 2
    assert skipped["route_carrier"] == 4
    assert skipped["route_delay"] == 3
    assert all(counts[q]["rejected"] == 5 for q in counts)
    assert all(counts[q]["kept"] + counts[q]["skipped"] == 11 for q in counts)
