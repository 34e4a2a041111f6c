"""Text layouts of flights and reports: bracketed lines, plain CSV and key/value reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.labels import flight_line
from flightlens.schema import FLIGHT_FIELDS, FLIGHT_SCHEMA


def to_flight_messages(flights: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus ``value``: the bracketed wire form of each flight."""
    return flights.select(*keys, flight_line().alias("value"))


def write_flights(flights: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store flights as Parquet partitioned by flight year, so year filters prune files.

    Rows are brought together by year first, in partitions of even size, so the number of files follows
    the amount of data and not the number of tasks.
    """
    (
        flights.withColumn("year", F.year("flight_date"))
        .hint("rebalance", "year")
        .write.mode(mode)
        .partitionBy("year")
        .parquet(path)
    )


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a flights table written by ``write_flights``; ``year`` comes back as a partition column."""
    return spark.read.parquet(path)


def write_flight_lines(flights: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store flights as bracketed text lines, one per flight."""
    flights.select(flight_line().alias("value")).write.mode(mode).text(path)


# White space around a value is part of it; Spark's CSV writer trims it by default.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: How characters that would end a line are written inside text fields; the percent sign marks them.
LINE_SAFE = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def _text_fields(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def on_one_line(text: Column) -> Column:
    """``text`` without line breaks, so that every row is one line and files stay splittable."""
    for character, code in LINE_SAFE.items():
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def with_line_breaks(text: Column) -> Column:
    """What ``on_one_line`` was given."""
    for character, code in reversed(LINE_SAFE.items()):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def write_flight_csv(flights: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the nine flight fields as plain comma-separated text; null is an empty field, see ``LINE_SAFE`` for line breaks."""
    (
        _text_fields(flights.select(*FLIGHT_FIELDS), on_one_line)
        .write.mode(mode)
        .option("header", "false")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .options(**EXACT_TEXT)
        .csv(path)
    )


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read nine-column flight CSV with the fixed flights schema; a malformed line fails the job."""
    rows = (
        spark.read.schema(FLIGHT_SCHEMA)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return _text_fields(rows, with_line_breaks)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result as tab-separated text with a header line, in one folder; see ``LINE_SAFE`` for line breaks."""
    _text_fields(df, on_one_line).write.mode(mode).option("sep", "\t").option("header", "true").options(**EXACT_TEXT).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a tab-separated report back with a fixed schema."""
    return _text_fields(spark.read.schema(schema).option("sep", "\t").option("header", "true").csv(path), with_line_breaks)


def key_value_report(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``key`` (the key parts joined by ``_``) and ``value``: the export form of a keyed result."""
    return df.select(F.concat_ws("_", *[F.col(k) for k in keys]).alias("key"), F.col(value).alias("value"))
