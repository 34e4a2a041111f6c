"""The archive jobs over the stored archive table, against a plain-Python reading.

The brute-force side unzips every archive with ``zipfile``, splits CSV lines
with the ``csv`` module and applies the cleaning rules written out by hand,
so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import zipfile

import pytest

from flightlens.plans import ingest
from flightlens.schema import RAW_FIELDS

WHITESPACE = " \t\n\x0b\f\r"
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
KINDS = {
    "day_of_week": "int",
    "flight_date": "date",
    "carrier": "text",
    "flight_num": "int",
    "dest": "text",
    "origin": "text",
    "dep_time": "text",
    "dep_delay": "dec",
    "arr_delay": "dec",
}


def convert(text, kind):
    """(ok, value) for one trimmed, non-empty field."""
    if kind == "text":
        return True, text
    if kind == "int":
        if INT.fullmatch(text) and -(2**31) <= int(text) < 2**31:
            return True, int(text)
        return False, None
    if kind == "dec":
        if DEC.fullmatch(text):
            value = float(text)
            return (not math.isinf(value)), value
        return False, None
    if DATE.fullmatch(text):
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    return False, None


def lines_of(data: bytes):
    text = data.decode("utf-8", errors="replace")
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return [line[:-1] if line.endswith("\r") else line for line in lines]


def brute_force(rows):
    """(inventory rows, accepted flights) of the archives, computed in plain Python."""
    inventory, flights = set(), set()
    for path, length, content in rows:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except (zipfile.BadZipFile, OSError, ValueError):
            inventory.add((path, None, False, None, None, length))
            continue
        for info in archive.infolist():
            is_csv = info.filename.lower().endswith(".csv")
            if not is_csv:
                inventory.add((path, info.filename, True, False, None, length))
                continue
            lines = lines_of(archive.read(info))
            inventory.add((path, info.filename, True, True, sum(1 for l in lines[1:] if l.strip()), length))
            for number, line in enumerate(lines, start=1):
                if not line.strip():
                    continue
                fields = next(csv.reader(io.StringIO(line)))
                record = dict(zip(RAW_FIELDS, fields))
                values, ok = {}, True
                for name, kind in KINDS.items():
                    text = (record.get(name) or "").strip(WHITESPACE)
                    if text == "":
                        values[name] = None
                        continue
                    good, value = convert(text, kind)
                    ok = ok and good
                    values[name] = value
                if record.get("flight_date", "").strip(WHITESPACE) == "FlightDate" or not ok:
                    continue
                flights.add((path, info.filename, number, *values.values()))
    return inventory, flights


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    stored = spark.read.parquet(f"{data_dir}/archive_files.parquet")
    rows = [(r["path"], r["length"], bytes(r["content"])) for r in stored.select("path", "length", "content").collect()]
    return data_dir, brute_force(rows)


def test_inventory_matches_plain_python(spark, case):
    data_dir, (inventory, _) = case
    got = {tuple(r) for r in ingest.archive_member_inventory_job(spark, data_dir).collect()}
    assert got == inventory


def test_cleaned_archives_match_plain_python(spark, case):
    data_dir, (_, flights) = case
    got = ingest.clean_ontime_archives_job(spark, data_dir)
    assert got.columns == ["path", "member", "line_number", *KINDS]
    rows = {tuple(r) for r in got.collect()}
    assert rows == flights
    assert len(rows) == got.count(), "no line is lost or repeated"
