"""Cleaning of extracted 73-field on-time records into the typed flights table.

White space around a field is ignored and an empty field is null. A record is
rejected when it is a header line (``flight_date`` is ``'FlightDate'``) or when a
non-empty kept field fails its type; records with nulls are kept, because
validity is decided per question. The 64 other fields are dropped by column
pruning right at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.parsing import nullif_empty, strip_whitespace, typed_value
from flightlens.schema import CHECK_ORDER, FIELD_KINDS, FLIGHT_FIELDS, RAW_FIELDS, RAW_SCHEMA

HEADER_DATE = "FlightDate"

# Every extract line ends with a comma; one more text column takes the empty last field.
_CSV_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("_trailing", T.StringType(), True)])


def read_ontime_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Extracted on-time CSV files as raw text records: ``source_file`` and the 73 fields.

    Quote-aware: text fields are in double quotes, a doubled quote is a quote,
    and commas inside quotes (``"Chicago, IL"``) stay in the field. Header
    lines come back as rows and are dropped by content when cleaning. Several
    paths or a glob read as one table that keeps repeated lines, one split per
    file block, so extracts are read in parallel. The CSV source gives no line
    numbers; key such records by something else, or read the archives, which
    number their lines.
    """
    raw = (
        spark.read.schema(_CSV_SCHEMA)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    return raw.select(F.col("_metadata.file_path").alias("source_file"), *RAW_FIELDS)


def _text(name: str) -> str:
    return f"_text_{name}"


def drop_headers(raw: DataFrame) -> DataFrame:
    """Raw records without the header lines of the extracts (``flight_date`` reads ``'FlightDate'``)."""
    header = F.coalesce(strip_whitespace(F.col("flight_date")) == F.lit(HEADER_DATE), F.lit(False))
    return raw.where(~header)


def checked_records(raw: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``reason``, ``field`` and the nine typed fields of every record.

    Three projections: trimmed text, typed values, then the verdict. Each
    step's columns are referenced several times by the next, so Catalyst keeps
    the steps apart and trims and converts every field once.
    """
    texts = raw.select(
        *keys, *[nullif_empty(strip_whitespace(F.col(name))).alias(_text(name)) for name in FLIGHT_FIELDS]
    )
    typed_kinds = [name for name in FLIGHT_FIELDS if FIELD_KINDS[name] != "text"]
    typed = texts.select(
        *keys,
        *[F.col(_text(name)) for name in typed_kinds],
        *[typed_value(F.col(_text(name)), FIELD_KINDS[name]).alias(name) for name in FLIGHT_FIELDS],
    )
    header = F.coalesce(F.col(_text("flight_date")) == F.lit(HEADER_DATE), F.lit(False))
    first_bad = F.coalesce(
        *[
            F.when(F.col(_text(name)).isNotNull() & F.col(name).isNull(), F.lit(name))
            for name in CHECK_ORDER
        ]
    )
    reason = F.when(header, F.lit("header")).when(first_bad.isNotNull(), F.lit("bad_value"))
    checked = typed.select(
        *keys,
        reason.alias("reason"),
        F.when(~header, first_bad).alias("field"),
        *FLIGHT_FIELDS,
    )
    # Spark pushes no filter below a generator, so a filter on the verdict doesn't repeat the field checks.
    return checked.select(F.inline(F.array(F.struct(*checked.columns))))


def record_outcomes(
    raw: DataFrame, keys: tuple[str, ...] = ("source_file", "line_number"), only: Column | None = None
) -> DataFrame:
    """Every distinct record: ``keys``, ``reason`` (null when accepted), ``field`` and the typed fields.

    Rows equal in ``keys`` are copies of one extract line, so one is kept.
    ``only`` keeps some of the outcomes before that, so only their rows are
    shuffled; copies are equal, which makes the answer the same.
    """
    checked = checked_records(raw, list(keys))
    return (checked if only is None else checked.where(only)).dropDuplicates(list(keys))


def accepted_records(outcomes: DataFrame, keys: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """The nine typed flight fields of the accepted outcomes."""
    return outcomes.where(F.col("reason").isNull()).select(*keys, *FLIGHT_FIELDS)


def rejected_records(outcomes: DataFrame, keys: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """The rejected outcomes with ``reason`` and the first failing ``field``."""
    return outcomes.where(F.col("reason").isNotNull()).select(*keys, "reason", "field")


def clean_ontime_records(raw: DataFrame, keys: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """Accepted records, one per distinct key, reduced to the nine typed flight fields."""
    return accepted_records(record_outcomes(raw, keys, F.col("reason").isNull()), keys)


def raw_record_rejects(raw: DataFrame, keys: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """Rejected records, one per distinct key, with ``reason`` and the first failing ``field``."""
    return rejected_records(record_outcomes(raw, keys, F.col("reason").isNotNull()), keys)


def flights_from_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The typed flights of extracted CSV files: every accepted line is one flight, repeats included.

    Lines in files carry no number, so nothing is de-duplicated.
    """
    return accepted_records(checked_records(read_ontime_csv(spark, paths), ["source_file"]), ("source_file",))
