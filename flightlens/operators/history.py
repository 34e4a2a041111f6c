"""How delays travel with an aircraft, and how they are spread over longer spans of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import nullif_empty, strip_whitespace, typed_value
from flightlens.sources.ontime import clean_ontime_records

#: Size of a quantile summary; its ranks are off by well under one hundredth, merged ones too.
SUMMARY_SIZE = 1_000


def aircraft_flights(raw: DataFrame) -> DataFrame:
    """The accepted on-time records with an aircraft, a scheduled departure, a date and an arrival delay.

    ``late_aircraft_delay`` is 0 where the record has no such number.
    """
    text = lambda name: nullif_empty(strip_whitespace(F.col(name)))
    late = F.coalesce(typed_value(text("late_aircraft_delay"), "decimal"), F.lit(0.0))
    own = {"tail_num": text("tail_num"), "crs_dep_time": text("crs_dep_time"), "late_aircraft_delay": late}
    # Copies of a record agree in these fields too, so they may join its key.
    flights = clean_ontime_records(raw.withColumns(own), ("source_file", "line_number", *own))
    return flights.dropna(subset=["tail_num", "crs_dep_time", "flight_date", "arr_delay"])


def delay_chains(flights: DataFrame) -> DataFrame:
    """Runs of flights of one aircraft and day, each of which carries its delay into the next.

    A late flight does so if the next one reports a delay by a late aircraft. ``carried_delay`` sums these
    reports. One window per aircraft and day finds where runs begin; no flight is joined to another.
    """
    day = ["tail_num", "flight_date"]
    in_order = Window.partitionBy(*day).orderBy("crs_dep_time", "source_file", "line_number")
    carried = (F.lag("arr_delay").over(in_order) > 0) & (F.col("late_aircraft_delay") > 0)
    marked = flights.withColumns({"carried": F.coalesce(carried, F.lit(False)), "place": F.row_number().over(in_order)})
    runs = marked.withColumn("run", F.sum((~F.col("carried")).cast("int")).over(in_order)).groupBy(*day, "run").agg(
        F.count("*").alias("flights"),
        F.min_by("arr_delay", "place").alias("first_delay"),
        F.max_by("arr_delay", "place").alias("last_delay"),
        F.sum(F.when(F.col("carried"), F.col("late_aircraft_delay"))).alias("carried_delay"),
    )
    number = F.row_number().over(Window.partitionBy(*day).orderBy("run")).alias("chain")
    return runs.where("flights > 1").select(*day, number, "flights", "first_delay", "last_delay", "carried_delay")


def monthly_delay_summaries(flights: DataFrame) -> DataFrame:
    """One mergeable quantile summary of arrival delays per carrier and month, to be stored and added to."""
    known = flights.dropna(subset=["carrier", "flight_date", "arr_delay"])
    return known.groupBy("carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count("*").alias("flights"), F.kll_sketch_agg_double("arr_delay", SUMMARY_SIZE).alias("summary")
    )


def delay_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Median and 90th percentile per carrier over the ``months`` that end with each month, from summaries alone."""
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH")))
    spans = summaries.select("carrier", ends.alias("end"), "flights", "summary")
    wanted = summaries.select("carrier", F.col("month").alias("end"))
    merged = spans.join(wanted, ["carrier", "end"], "left_semi").groupBy("carrier", F.col("end").alias("month")).agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_double("summary").alias("summary")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("summary", F.lit(q))
    return merged.select("carrier", "month", "flights", quantile(0.5).alias("median_delay"), quantile(0.9).alias("p90_delay"))
