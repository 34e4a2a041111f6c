"""Normalisation of airport codes given by people (watchlists, trip requests)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.parsing import strip_whitespace


def clean_code(c: Column) -> Column:
    """Trim white space and upper-case an airport code typed by a person."""
    return F.upper(strip_whitespace(c))
