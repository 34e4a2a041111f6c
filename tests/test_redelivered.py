"""Flights delivered again under new message ids are reported once each.

The messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from flightlens.operators.quality import redelivered_flights
from flightlens.sources.flight_lines import message_outcomes
from pyspark.sql import functions as F

SENT = [
    (1, "2008-03-04 07:00:00", "(2,2008-03-04,MQ,101,ORD,CMI,0710,-2.0,-14.0)"),
    (2, "2008-03-04 09:00:00", "(2,2008-03-04,MQ,101,ORD,CMI,0710,-2.0,-14.0)"),
    (3, "2008-03-05 01:00:00", "(2,2008-03-04,MQ,101,ORD,CMI,0710,-2.0,-14.0)"),
    (4, "2008-03-06 10:00:00", "(4,2008-03-06,AA,205,LAX,ORD,,,)"),
    (5, "2008-03-06 11:00:00", "(4,2008-03-06,AA,205,LAX,ORD,,,)"),
    (6, "2008-03-06 12:00:00", "(4,2008-03-06,AA,206,LAX,ORD,1300,1.0,2.0)"),
    (6, "2008-03-06 12:00:00", "(4,2008-03-06,AA,206,LAX,ORD,1300,1.0,2.0)"),
    (7, "2008-03-06 12:00:00", "(,FlightDate,UniqueCarrier,,Dest,Origin,DepTime,,)"),
    (8, "2008-03-06 12:30:00", "(,FlightDate,UniqueCarrier,,Dest,Origin,DepTime,,)"),
]


def test_each_redelivered_flight_once(spark):
    lines = spark.createDataFrame(SENT, "msg_id BIGINT, published_at STRING, value STRING").withColumn(
        "published_at", F.to_timestamp("published_at")
    )
    outcomes = message_outcomes(lines, keep=("published_at",)).where(F.col("reason").isNull())
    got = {(r["carrier"], r["flight_num"]): r for r in redelivered_flights(outcomes).collect()}
    assert set(got) == {("MQ", 101), ("AA", 205)}, "a repeated id is one message; rejected lines are no flights"
    mq = got[("MQ", 101)]
    assert (mq["messages"], mq["first_msg_id"], mq["last_msg_id"]) == (3, 1, 3)
    assert mq["last_published_at"] == dt.datetime(2008, 3, 5, 1, 0)
    assert got[("AA", 205)]["messages"] == 2, "null fields compare equal"
