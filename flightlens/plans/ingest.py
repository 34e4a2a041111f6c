"""Collection jobs: raw extracts and archives into the flights table, and back out as messages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.plans.common import flights, table, workspace
from flightlens.schema import FLIGHT_FIELDS
from flightlens.sources import archives
from flightlens.sources.ontime import (
    accepted_records,
    checked_records,
    clean_ontime_records,
    raw_record_rejects,
    record_outcomes,
    rejected_records,
)
from flightlens.sources.text_formats import (
    read_flight_csv,
    to_flight_messages,
    write_flight_csv,
    write_flight_lines,
    write_flights,
)

RAW_KEYS = ("source_file", "line_number")
ARCHIVE_KEYS = ("path", "member", "line_number")


def clean_ontime_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extracted records; store flights by year and quarantine the rejects."""
    out = workspace(spark, "flights_from_extracts")
    # Both outputs come from one pass; lost cached blocks are recomputed from the extracts.
    outcomes = record_outcomes(table(spark, data_dir, "ontime_raw"), RAW_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_records(outcomes, RAW_KEYS)
        write_flights(accepted, f"{out}/flights", mode="overwrite")
        rejected_records(outcomes, RAW_KEYS).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        outcomes.unpersist()
    return spark.read.schema(accepted.schema).parquet(f"{out}/flights").select(*RAW_KEYS, *FLIGHT_FIELDS)


def raw_record_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that cleaning rejects, with the reason and first failing field."""
    return raw_record_rejects(table(spark, data_dir, "ontime_raw"), RAW_KEYS)


def archive_member_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive and member: whether it opens, whether it is CSV, how many data lines."""
    return archives.archive_member_inventory(table(spark, data_dir, "archive_files")).drop("damaged")


def clean_ontime_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all archives, clean their CSV lines and store flights, in Parquet by year and as lines.

    Archives that do not open and damaged members are listed in ``unreadable``; rejected lines go
    to ``quarantine``; non-CSV members are skipped by the reader.
    """
    packed = table(spark, data_dir, "archive_files")
    out = workspace(spark, "flights_from_archives")
    # Every archive is unpacked once, into the fields that the flights need and a row on each member.
    # Reading that back splits by Parquet row group, so an archive that holds
    # most of the lines is unzipped in one task but checked by many.
    staged = f"{out}/members"
    fields = [F.col(f"r.{name}").alias(name) for name in FLIGHT_FIELDS]
    contents = archives.read_archives(packed).withColumn("r", archives.raw_fields())
    contents.select(*archives.CONTENT_SCHEMA.names, *fields).drop("line").write.mode("overwrite").parquet(staged)
    contents = spark.read.parquet(staged)
    members = archives.members_of(contents)
    members.where("NOT readable OR damaged").write.mode("overwrite").parquet(f"{out}/unreadable")
    records = archives.lines_of(contents, members).select(*ARCHIVE_KEYS, *FLIGHT_FIELDS)
    # Archive lines are unique by (path, member, line_number), so they need no
    # de-duplication; both outputs come from one pass of the field checks.
    outcomes = checked_records(records, list(ARCHIVE_KEYS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_records(outcomes, ARCHIVE_KEYS).write.mode("overwrite").parquet(f"{out}/quarantine")
        accepted = accepted_records(outcomes, ARCHIVE_KEYS)
        write_flights(accepted, f"{out}/flights", mode="overwrite")
    finally:
        outcomes.unpersist()
    stored = spark.read.schema(accepted.schema).parquet(f"{out}/flights").select(*ARCHIVE_KEYS, *FLIGHT_FIELDS)
    write_flight_lines(stored, f"{out}/lines", mode="overwrite")
    return stored


def publish_flight_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the cleaned extracts into bracketed flight messages and drop them in a watched folder."""
    cleaned = clean_ontime_records(table(spark, data_dir, "ontime_raw"), RAW_KEYS)
    messages = to_flight_messages(cleaned, list(RAW_KEYS))
    folder = workspace(spark, "topics", "flights")
    messages.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def read_flight_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the parsed flights through plain nine-column CSV and read them back."""
    path = workspace(spark, "flights_csv")
    write_flight_csv(flights(spark, data_dir), path, mode="overwrite")
    return read_flight_csv(spark, path)
