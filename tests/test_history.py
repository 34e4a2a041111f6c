"""Delay chains, rolling quantiles and correction lags, each against a plain computation. All flights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flightlens.operators import history
from flightlens.plans import streams
from flightlens.plans.common import table
from flightlens.schema import RAW_FIELDS
from flightlens.sources.flight_lines import parse_flight_lines

DAY = dt.date(2008, 3, 4)


def test_chains_end_where_no_delay_is_carried(spark):
    flights = [  # aircraft, departure, delay on arrival, delay by a late aircraft
        ("N1", "0600", "20", None), ("N1", "0800", "15", "10"), ("N1", "1000", "0", "5"), ("N1", "1200", "30", "7"), ("N1", "1400", "9", "x"),
        ("N1", "1600", "5", "4"), (" N1 ", "1800", "-3", "2.5"), ("N2", "0600", "5", "5"), ("N2", "", "5", "5"), ("", "0700", "5", "5"), ("N3", "0600", "9", "1"), ("N3", "0700", None, "9"),
    ]
    rows = [
        {"source_file": "f", "line_number": i, "flight_date": str(DAY), "tail_num": tail, "crs_dep_time": at, "arr_delay": delay, "late_aircraft_delay": late}
        for i, (tail, at, delay, late) in enumerate(flights)
    ]
    schema = "source_file STRING, line_number BIGINT, " + ", ".join(f"{name} STRING" for name in RAW_FIELDS)
    raw = spark.createDataFrame(rows * 2, schema)  # every line twice
    got = history.delay_chains(history.aircraft_flights(raw)).orderBy("chain").collect()
    assert [tuple(row) for row in got] == [("N1", DAY, 1, 3, 20.0, 0.0, 15.0), ("N1", DAY, 2, 3, 9.0, -3.0, 6.5)]
    assert history.delay_chains(history.aircraft_flights(raw.limit(0))).count() == 0


def test_quantiles_cover_twelve_months_of_the_same_carrier(spark):
    rng = random.Random(5)
    rows = [(rng.choice("AB"), dt.date(2006 + m // 12, m % 12 + 1, 1 + n % 28), float(rng.randint(-20, 200) + m)) for m in (0, 1, 5, 12, 13, 24) for n in range(900)]
    flights = spark.createDataFrame([*rows, (None, DAY, 1.0), ("A", None, 1.0), ("A", DAY, None)], "carrier STRING, flight_date DATE, arr_delay DOUBLE")
    got = history.delay_quantiles(history.monthly_delay_summaries(flights)).collect()
    assert len(got) == 12
    for row in got:
        end = row.month.year * 12 + row.month.month
        delays = [delay for carrier, day, delay in rows if carrier == row.carrier and 0 <= end - day.year * 12 - day.month < 12]
        assert row.flights == len(delays)
        for q, value in ((0.5, row.median_delay), (0.9, row.p90_delay)):
            assert sum(delay < value for delay in delays) <= (q + 0.01) * len(delays)
            assert sum(delay <= value for delay in delays) >= (q - 0.01) * len(delays)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_correction_lags_equal_a_batch_join(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def messages(name):
        lines = table(spark, data_dir, name)
        times = lines.select("msg_id", F.col("published_at").cast("double").alias("at")).distinct()
        return parse_flight_lines(lines).join(times, "msg_id").collect()

    flight = lambda row: (row.origin, row.dest, row.flight_date, row.dep_time, row.carrier, row.flight_num)
    sent: dict = {}
    for row in messages("flight_lines"):
        sent.setdefault(flight(row), []).append(row)
    want = {}
    for new in messages("flight_corrections"):
        for old in sent.get(flight(new), []):
            if 0 <= new.at - old.at <= 86_400:
                change = None if None in (new.arr_delay, old.arr_delay) else new.arr_delay - old.arr_delay
                want[old.msg_id, new.msg_id] = pytest.approx(new.at - old.at, abs=1e-5), change
    got = streams.correction_lag_job(spark, data_dir).collect()
    assert len(got) == len(want) > 0
    assert {(row.msg_id, row.correction_id): (row.lag_seconds, row.delay_change) for row in got} == want
