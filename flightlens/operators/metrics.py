"""Traffic counts and mean delays (the aggregate questions).

Each question keeps the flights whose keys and measure are all present; there
is no global ``dropna``, because validity is per question. Means are plain,
unweighted averages in double precision, so whole-minute sums are exact in any
order. Aggregates run as partial (map-side) plus final hash aggregates, so a
hot key such as the busiest airport is combined inside each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.schema import REQUIRED


def valid_flights(flights: DataFrame, required: list[str]) -> DataFrame:
    """Flights whose ``required`` fields are all non-null."""
    return flights.dropna(how="any", subset=list(required))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport: ``airport``, ``movements``.

    A flight counts only with both ends present; it adds one movement to each
    end, two when origin equals destination.
    """
    counted = valid_flights(flights, REQUIRED["airport_traffic"])
    ends = counted.select(F.explode(F.array("origin", "dest")).alias("airport"))
    return ends.groupBy("airport").agg(F.count(F.lit(1)).alias("movements"))


def mean_delay(flights: DataFrame, keys: list[str], measure: str, required: list[str]) -> DataFrame:
    """Plain mean of ``measure`` and the number of counted flights per ``keys``."""
    counted = valid_flights(flights, required)
    return counted.groupBy(*keys).agg(
        F.avg(measure).alias("mean_delay"),
        F.count(F.lit(1)).alias("flights"),
    )


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier."""
    return mean_delay(flights, ["carrier"], "arr_delay", REQUIRED["carrier_delay"])


def weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per day of week (as given in the data, 1 is Monday)."""
    return mean_delay(flights, ["day_of_week"], "arr_delay", REQUIRED["weekday_delay"])


def airport_carrier_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per origin airport and carrier."""
    return mean_delay(flights, ["origin", "carrier"], "dep_delay", REQUIRED["airport_carrier"])


def airport_dest_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per directed route."""
    return mean_delay(flights, ["origin", "dest"], "dep_delay", REQUIRED["airport_dest"])


def route_carrier_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route and carrier."""
    return mean_delay(flights, ["origin", "dest", "carrier"], "arr_delay", REQUIRED["route_carrier"])


def route_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route over all its flights (not a mean of carrier means)."""
    return mean_delay(flights, ["origin", "dest"], "arr_delay", REQUIRED["route_delay"])


# The keyed tables of mean delays: their keys and the delay that each averages.
MEAN_TABLES = {
    "airport_carrier": (["origin", "carrier"], "dep_delay"),
    "airport_dest": (["origin", "dest"], "dep_delay"),
    "route_carrier": (["origin", "dest", "carrier"], "arr_delay"),
    "route_delay": (["origin", "dest"], "arr_delay"),
}


def keyed_means(flights: DataFrame, only: dict[str, Column] | None = None) -> DataFrame:
    """All keyed tables of mean delays in one pass: ``result_table, origin, dest, carrier, mean_delay, flights``.

    A flight is listed once for each table that counts it, and one aggregate
    combines the entries inside each task before the shuffle. Columns outside a
    table's key are null. ``only`` says per table which flights it may count.
    """
    entries = []
    for name, (keys, measure) in MEAN_TABLES.items():
        counted = F.lit(True) if only is None else only[name]
        for field in REQUIRED[name]:
            counted = counted & F.col(field).isNotNull()
        parts = [(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in ("origin", "dest", "carrier")]
        entries.append(F.when(counted, F.struct(F.lit(name).alias("result_table"), *parts, F.col(measure).alias("delay"))))
    listed = flights.select(F.explode(F.array(*entries)).alias("entry")).where(F.col("entry").isNotNull())
    return listed.select("entry.*").groupBy("result_table", "origin", "dest", "carrier").agg(
        F.avg("delay").alias("mean_delay"),
        F.count(F.lit(1)).alias("flights"),
    )


def flights_in_year(flights: DataFrame, year: int) -> DataFrame:
    """Flights dated in ``year``.

    A range predicate on ``flight_date``, so Parquet statistics can skip row
    groups; on a stored flights table partitioned by ``year`` the partition
    column is tested as well, so other years' folders are not even listed
    for reading.
    """
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    kept = flights.where((F.col("flight_date") >= start) & (F.col("flight_date") < end))
    if "year" in flights.columns:
        kept = kept.where(F.col("year") == year)
    return kept


def filter_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows whose ``origin`` is in the one-column ``airports`` set (a semi join)."""
    return df.join(airports.select(F.col("origin")).distinct(), ["origin"], "left_semi")


def filter_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows whose directed route ``(origin, dest)`` is in ``routes`` (a semi join)."""
    return df.join(routes.select("origin", "dest").distinct(), ["origin", "dest"], "left_semi")
