"""Column expressions shared by the jobs: parsing, validation, codes and labels.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from flightlens.functions.codes import clean_code
from flightlens.functions.labels import departure_label, flight_label, flight_line, route_label
from flightlens.functions.parsing import (
    is_text_valid,
    nullif_empty,
    strip_whitespace,
    typed_value,
)

__all__ = [
    "clean_code",
    "departure_label",
    "flight_label",
    "flight_line",
    "is_text_valid",
    "nullif_empty",
    "route_label",
    "strip_whitespace",
    "typed_value",
]
