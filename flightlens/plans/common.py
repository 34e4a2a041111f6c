"""Input tables and the work folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.codes import clean_code
from flightlens.sources.flight_lines import parse_flight_lines
from flightlens.sources.results import file_system_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed flights parsed from the published messages, one row per accepted ``msg_id``."""
    return parse_flight_lines(table(spark, data_dir, "flight_lines"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables (``spark.checkpoint.dir``).

    When the setting is missing and Spark runs in local mode, every task runs
    on this machine, so a fresh folder here serves as the shared one; it is
    made once and set as the checkpoint folder of the session. On a cluster
    the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightlens-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


# Session setting naming the folder the jobs store their tables and reports in.
OUTPUT_DIR_CONF = "spark.flightlens.outputDir"


def _output_folder(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_folder(spark)}/flightlens"
    return "/".join([base.rstrip("/"), *parts])


def workspace(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run of the job named by ``parts``.

    It lies below ``spark.flightlens.outputDir`` when set, otherwise below the
    shared folder. Every run writes its own folder, named after its start, so
    results that were read from an earlier run stay valid; ``newest_output``
    finds the current copy.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{_output_folder(spark, *parts)}/{started}-{uuid.uuid4().hex[:8]}"


def newest_output(spark: SparkSession, *parts: str, name: str = "") -> str | None:
    """Where the newest finished run of a job stored its output ``name``, or None before the first.

    A run counts once Spark has marked that output as completely written, so a
    run that failed half-way leaves the copy before it current.
    """
    fs, folder = file_system_path(spark, _output_folder(spark, *parts))
    runs = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    for run in sorted(runs, reverse=True):
        output = "/".join(filter(None, [_output_folder(spark, *parts), run, name]))
        if fs.exists(file_system_path(spark, f"{output}/_SUCCESS")[1]):
            return output
    return None


def watched_airports(watchlists: DataFrame, list_name: str) -> DataFrame:
    """The set of airports (``origin``) on one watchlist, codes trimmed and upper-cased."""
    return (
        watchlists.where(F.col("list_name") == list_name)
        .select(clean_code(F.col("origin")).alias("origin"))
        .distinct()
    )


def watched_routes(watchlists: DataFrame, list_name: str) -> DataFrame:
    """The set of directed routes (``origin, dest``) on one watchlist, codes trimmed and upper-cased."""
    return (
        watchlists.where(F.col("list_name") == list_name)
        .select(clean_code(F.col("origin")).alias("origin"), clean_code(F.col("dest")).alias("dest"))
        .distinct()
    )
