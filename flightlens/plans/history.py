"""Jobs on how delays arise and develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import history
from flightlens.plans.common import flights, table, workspace


def aircraft_delay_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late arrivals that each aircraft carries into its next flights of the day."""
    return history.delay_chains(history.aircraft_flights(table(spark, data_dir, "ontime_raw")))


def delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of arrival delays per carrier over twelve months.

    The monthly summaries are stored, so the next month needs only its own flights besides them.
    """
    stored = workspace(spark, "delay_summaries")
    history.monthly_delay_summaries(flights(spark, data_dir)).write.parquet(stored)
    return history.delay_quantiles(spark.read.parquet(stored))
