"""Generated flight messages: the parser agrees with the rules written out in plain Python.

Every line below is generated for the test.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlens.schema import FLIGHT_FIELDS
from flightlens.sources.flight_lines import line_outcomes

WHITESPACE = " \t\n\x0b\f\r"
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
KIND = {"day_of_week": "int", "flight_num": "int", "flight_date": "date", "dep_delay": "dec", "arr_delay": "dec"}


def convert(text, kind):
    """(ok, value) of one non-empty field."""
    if kind == "int":
        if INT.fullmatch(text) and -(2**31) <= int(text) < 2**31:
            return True, int(text)
        return False, None
    if kind == "dec":
        return (True, float(text)) if DEC.fullmatch(text) else (False, None)
    if kind == "date":
        if DATE.fullmatch(text):
            try:
                return True, dt.date.fromisoformat(text)
            except ValueError:
                return False, None
        return False, None
    return True, text


def expected(value):
    """(reason, nine values) by the documented rules."""
    if value is None or value.strip(WHITESPACE) == "":
        return "empty", None
    text = value.strip(WHITESPACE)
    parts = text[1:-1].split(",") if len(text) >= 2 else []
    if not (text.startswith("(") and text.endswith(")") and len(text) >= 2 and len(parts) == 9):
        return "shape", None
    values, ok = [], True
    for name, raw in zip(FLIGHT_FIELDS, parts):
        if raw == "":
            values.append(None)
            continue
        good, v = convert(raw, KIND.get(name, "text"))
        ok = ok and good
        values.append(v)
    return (None, tuple(values)) if ok else ("bad_value", None)


ints = st.one_of(
    st.integers(-9, 9).map(str),
    st.sampled_from(["+3", "-0", "007", "99999999999", "1.0", "x", " 4", ""]),
)
decs = st.one_of(
    st.integers(-300, 300).map(lambda n: f"{n}.00"),
    st.sampled_from(["-2.0", ".5", "5.", "1e2", "-1E-1", "1O.00", "NA", "12..0", "+4", "", "-", "."]),
)
dates = st.one_of(
    st.dates(dt.date(2007, 11, 1), dt.date(2008, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["2008/03/04", "2008-02-30", "2008-13-01", "FlightDate", "08-03-04", ""]),
)
texts = st.sampled_from(["MQ", "PA (1)", "ORD", "cmi", "", " LAX", "2400", "0710", "1200", "Dest"])

fields = st.tuples(ints, dates, texts, ints, texts, texts, texts, decs, decs)
wrapped = fields.map(lambda f: "(" + ",".join(f) + ")")
pads = st.sampled_from(["", " ", "\t", "\r", " \t "])
lines = st.one_of(
    st.tuples(pads, wrapped, pads).map("".join),
    wrapped.map(lambda s: s[:-1]),
    wrapped.map(lambda s: s.replace(",", ",,", 1)),
    st.sampled_from(["", "   ", "()", "(", ")", "(,,,,,,,,)"]),
    st.none(),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=60))
def test_parser_follows_the_rules(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id BIGINT, value STRING")
    got = {r["msg_id"]: (r["reason"], tuple(r[n] for n in FLIGHT_FIELDS)) for r in line_outcomes(df).collect()}
    for i, v in rows:
        reason, typed = expected(v)
        assert got[i][0] == reason, (v, got[i])
        if reason is None:
            assert got[i][1] == typed, (v, got[i])
