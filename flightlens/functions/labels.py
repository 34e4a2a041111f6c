"""Display labels of legs and the bracketed wire format of a flight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.schema import FLIGHT_FIELDS


def route_label(origin: Column, dest: Column) -> Column:
    """``'CMI=>ORD'``."""
    return F.concat(origin, F.lit("=>"), dest)


def flight_label(carrier: Column, flight_num: Column) -> Column:
    """``'MQ 101'``; the carrier text is kept as is, so ``'PA (1) 202'`` is valid."""
    return F.concat(carrier, F.lit(" "), flight_num.cast("string"))


def departure_label(flight_date: Column, dep_time: Column) -> Column:
    """``'2008-03-04 0710'``."""
    return F.concat(F.date_format(flight_date, "yyyy-MM-dd"), F.lit(" "), dep_time)


def _field_text(name: str) -> Column:
    c = F.col(name)
    if name == "flight_date":
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def flight_fields_text(sep: str = ",") -> Column:
    """The nine fields in wire order joined by ``sep``; null fields are empty.

    ``concat_ws`` would skip nulls and shift later fields, so each field is
    coalesced to the empty string first.
    """
    return F.concat_ws(sep, *[_field_text(n) for n in FLIGHT_FIELDS])


def flight_line() -> Column:
    """The bracketed message of one flight: ``(f1,...,f9)`` with exactly eight commas."""
    return F.concat(F.lit("("), flight_fields_text(","), F.lit(")"))
