"""ZIP archives built in the test: quoted commas, a non-CSV member, a truncated archive.

All archive contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from flightlens.schema import RAW_FIELDS
from flightlens.sources import archives
from flightlens.sources.ontime import clean_ontime_records, raw_record_rejects

KEYS = ("path", "member", "line_number")


def csv_line(values: dict[str, str]) -> str:
    out = []
    for name in RAW_FIELDS:
        v = values.get(name, "")
        if name in ("origin_city", "dest_city", "carrier", "tail_num"):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out) + ","


def flight(day, date, carrier, num, origin, dest, dep_time, dep, arr, city='Chicago, IL'):
    return csv_line(
        {
            "day_of_week": day,
            "flight_date": date,
            "carrier": carrier,
            "flight_num": num,
            "origin": origin,
            "origin_city": city,
            "dest": dest,
            "dest_city": 'Los "Angeles", CA',
            "dep_time": dep_time,
            "dep_delay": dep,
            "arr_delay": arr,
        }
    )


# Header names as in the public layout for the two fields that matter here.
HEADER_NAMES = {"day_of_week": "DayOfWeek", "flight_date": "FlightDate"}
HEADER = ",".join(f'"{HEADER_NAMES.get(n, n)}"' for n in RAW_FIELDS) + ","


def zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def packed(spark):
    march = "\n".join(
        [
            HEADER,
            flight("2", "2008-03-04", "MQ", "101", "CMI", "ORD", "0710", "-2.00", "-14.00"),
            flight("4", "2008-03-06", "PA (1)", "202", "ORD", "LAX", "1200", "3.00", "-40.00", city="Urbana, IL"),
            "",
            flight("4", "2008-03-06", "AA", "205", "ORD", "LAX", "", "", ""),
            flight("2", "2008-03-04", "AA", "501", "CMI", "ORD", "0800", "NA", "3.00"),
        ]
    ) + "\r\n"
    april = "\n".join([HEADER, flight("1", "2008/04/07", "UA", "7", "SFO", "LAX", "0900", "1.00", "2.00")])
    good = zip_bytes({"ontime_2008_03.csv": march, "readme.html": "<html>notes</html>"})
    other = zip_bytes({"ONTIME_2008_04.CSV": april})
    rows = [
        ("/landing/a.zip", dt.datetime(2009, 1, 1), len(good), good),
        ("/landing/b.zip", dt.datetime(2009, 1, 2), len(other), other),
        ("/landing/broken.zip", dt.datetime(2009, 1, 3), 40, good[:40]),
    ]
    return spark.createDataFrame(rows, "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY")


def test_inventory(packed):
    got = {(r["path"], r["member"]): r for r in archives.archive_member_inventory(packed).collect()}
    assert set(got) == {
        ("/landing/a.zip", "ontime_2008_03.csv"),
        ("/landing/a.zip", "readme.html"),
        ("/landing/b.zip", "ONTIME_2008_04.CSV"),
        ("/landing/broken.zip", None),
    }
    assert got[("/landing/a.zip", "ontime_2008_03.csv")]["data_lines"] == 4
    assert got[("/landing/a.zip", "readme.html")]["is_csv"] is False
    assert got[("/landing/a.zip", "readme.html")]["data_lines"] is None
    assert got[("/landing/b.zip", "ONTIME_2008_04.CSV")]["is_csv"] is True
    broken = got[("/landing/broken.zip", None)]
    assert broken["readable"] is False and broken["data_lines"] is None and broken["bytes"] == 40


def test_members_split_quoted_fields(packed):
    members = archives.read_archive_members(packed)
    row = members.where("line_number = 2 AND path = '/landing/a.zip'").first()
    assert row["origin_city"] == "Chicago, IL"
    assert row["dest_city"] == 'Los "Angeles", CA'
    assert row["dest"] == "ORD" and row["origin"] == "CMI"


def test_clean_and_reject(packed):
    members = archives.read_archive_members(packed)
    cleaned = {(r["path"], r["line_number"]): r for r in clean_ontime_records(members, KEYS).collect()}
    assert set(cleaned) == {("/landing/a.zip", 2), ("/landing/a.zip", 3), ("/landing/a.zip", 5)}
    assert cleaned[("/landing/a.zip", 3)]["carrier"] == "PA (1)"
    assert cleaned[("/landing/a.zip", 5)]["dep_delay"] is None
    rejects = {(r["path"], r["line_number"]): (r["reason"], r["field"]) for r in raw_record_rejects(members, KEYS).collect()}
    assert rejects == {
        ("/landing/a.zip", 1): ("header", None),
        ("/landing/a.zip", 6): ("bad_value", "dep_delay"),
        ("/landing/b.zip", 1): ("header", None),
        ("/landing/b.zip", 2): ("bad_value", "flight_date"),
    }


def test_a_damaged_member_is_listed_and_the_others_are_read(spark):
    good, bad = "\n".join([HEADER, "a,b"]), "x" * 5000
    content = bytearray(zip_bytes({"good.csv": good, "bad.csv": bad}))
    # The packed bytes of the second member are spoilt on purpose.
    start = content.index(b"bad.csv") + len("bad.csv")
    content[start : start + 8] = b"\xff" * 8
    packed = spark.createDataFrame([("a.zip", len(content), content)], "path STRING, length BIGINT, content BINARY")
    listed = {r.member: (r.readable, r.damaged, r.data_lines) for r in archives.archive_member_inventory(packed).collect()}
    assert listed == {"good.csv": (True, False, 1), "bad.csv": (True, True, None)}
    assert {r.member for r in archives.read_archive_lines(packed).collect()} == {"good.csv"}
