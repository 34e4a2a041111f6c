"""Flight messages: bracketed lines as published to the flight stream.

A message is ``(day_of_week,flight_date,carrier,flight_num,dest,origin,
dep_time,dep_delay,arr_delay)``: nine comma-separated fields inside one pair of
brackets, destination before origin, null as an empty field. The same parser
serves the batch table and the stream, so both sides apply identical rules.

Parsing runs as three projections (trim and split, typed fields, reason).
Each step's result is referenced several times by the next, so Catalyst keeps
them as separate columns instead of inlining the split into every field, and
the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parsing import nullif_empty, strip_whitespace, typed_value
from flightlens.schema import FIELD_KINDS, FLIGHT_FIELDS

_TEXT = "_text"
_PARTS = "_parts"


def _raw(name: str) -> str:
    return f"_raw_{name}"


def parse_messages(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, a ``reason`` and the nine typed fields of every message.

    ``reason`` is null for an accepted line, otherwise the first that applies:
    ``'empty'`` (null or only white space), ``'shape'`` (not one pair of
    brackets around exactly nine fields) or ``'bad_value'`` (a non-empty
    number or date that does not convert, which covers header lines).
    """
    step1 = lines.select(*keep, F.col("value").alias("_value"), strip_whitespace(F.col("value")).alias(_TEXT))
    text = F.col(_TEXT)
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    step2 = step1.select(*keep, "_value", _TEXT, F.split(inner, ",", -1).alias(_PARTS))
    parts = F.col(_PARTS)
    shaped = text.startswith("(") & text.endswith(")") & (F.length(text) >= 2) & (F.size(parts) == 9)
    step3 = step2.select(
        *keep,
        F.when(F.col("_value").isNull() | (text == ""), F.lit("empty")).when(~shaped, F.lit("shape")).alias("_shape"),
        *[nullif_empty(F.get(parts, i)).alias(_raw(name)) for i, name in enumerate(FLIGHT_FIELDS)],
    )
    step4 = step3.select(
        *keep,
        "_shape",
        *[_raw(n) for n in FLIGHT_FIELDS if FIELD_KINDS[n] != "text"],
        *[typed_value(F.col(_raw(n)), FIELD_KINDS[n]).alias(n) for n in FLIGHT_FIELDS],
    )
    all_valid = F.lit(True)
    for name in FLIGHT_FIELDS:
        if FIELD_KINDS[name] != "text":
            all_valid = all_valid & (F.col(_raw(name)).isNull() | F.col(name).isNotNull())
    reason = F.coalesce(F.col("_shape"), F.when(~all_valid, F.lit("bad_value")))
    parsed = step4.select(*keep, reason.alias("reason"), *FLIGHT_FIELDS)
    # Spark pushes no filter below a generator, so a filter on the result tests the parsed
    # columns instead of splitting the line again for each of them. It needs no shuffle.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def message_outcomes(lines: DataFrame, keep: tuple[str, ...] = (), only: Column | None = None) -> DataFrame:
    """Every distinct message: ``msg_id``, ``keep``, ``reason``, ``value`` and the nine typed fields.

    ``reason`` is null for an accepted message. ``value`` keeps the stored text
    of a rejected message and is null for accepted ones, so the shuffle of the
    de-duplication carries the text only for the few lines that need it.

    ``only`` keeps some of the outcomes before the copies of a message are
    dropped, so only their rows are shuffled. Copies are equal, which makes the
    answer the same as filtering afterwards.
    """
    parsed = parse_messages(lines, ["msg_id", *keep, "value"])
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("value"))
    unique = parsed.select("msg_id", *keep, "reason", rejected_text.alias("value"), *FLIGHT_FIELDS)
    return (unique if only is None else unique.where(only)).dropDuplicates(["msg_id"])


def accepted_messages(outcomes: DataFrame) -> DataFrame:
    """The typed flights of the accepted outcomes."""
    return outcomes.where(F.col("reason").isNull()).select("msg_id", *FLIGHT_FIELDS)


def rejected_messages(outcomes: DataFrame) -> DataFrame:
    """The rejected outcomes with their stored text and reason."""
    return outcomes.where(F.col("reason").isNotNull()).select("msg_id", "value", "reason")


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed flights from messages, one row per distinct accepted ``msg_id``.

    Rows sharing a ``msg_id`` are copies of one message, so one is kept;
    different ids with equal text stay separate flights. Catalyst prunes the
    shuffle on ``msg_id`` to the fields a consumer reads.
    """
    return accepted_messages(message_outcomes(lines, only=F.col("reason").isNull()))


def flight_line_rejects(lines: DataFrame) -> DataFrame:
    """Messages the parser rejects, one row per distinct ``msg_id``, with the stored text and the reason."""
    return rejected_messages(message_outcomes(lines, only=F.col("reason").isNotNull()))


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Every distinct message with its reason (null when accepted) and typed fields."""
    return message_outcomes(lines).drop("value")


def read_flight_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files of bracketed flight lines, one line per flight: ``source_file`` and ``value``."""
    lines = spark.read.text(paths)
    return lines.select(F.col("_metadata.file_path").alias("source_file"), F.col("value"))


def flights_from_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The typed flights of line files: every accepted line is one flight, repeats included.

    Lines in files carry no message id, so nothing is de-duplicated.
    """
    parsed = parse_messages(read_flight_line_files(spark, paths), ["source_file"])
    return parsed.where(F.col("reason").isNull()).select("source_file", *FLIGHT_FIELDS)


def line_file_rejects(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of line files that are no flight, with the reason."""
    parsed = parse_messages(read_flight_line_files(spark, paths), ["source_file", "value"])
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "value", "reason")
