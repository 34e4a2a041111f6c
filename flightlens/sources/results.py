"""Keyed result tables on plain Parquet.

A keyed table is a folder of Parquet files to which every write adds the rows it changes, marked with a
``version``. The current table is one aggregate: per key, the row of the newest version. A replayed
micro-batch adds equal rows under its old version, which changes nothing. Tables whose winner is decided by the data
rather than by the write order (the latest ``written_at`` of a result write, the latest ``published_at`` of
a leg) are reduced by those columns instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# The key columns of each table in the result store.
RESULT_KEYS = {
    "airport_carrier": ["origin", "carrier"],
    "airport_dest": ["origin", "dest"],
    "route_carrier": ["origin", "dest", "carrier"],
    "route_delay": ["origin", "dest"],
}
# The mean delay a writer stores when it had no flights for a key.
NO_FLIGHTS = -1.0


def append_version(df: DataFrame, root: str, version: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add ``df`` as version ``version`` of the keyed table at ``root``, in folders by ``partition_by``."""
    df.withColumn("version", F.lit(int(version)).cast("bigint")).write.mode("append").partitionBy(*partition_by).parquet(root)


def latest_rows(versions: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` (default: the newest ``version``)."""
    order = order or ["version"]
    values = [c for c in versions.columns if c not in keys and c not in order]
    best = versions.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *values]])


def file_system_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as that file system takes it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def read_keyed_table(
    spark: SparkSession, root: str, keys: list[str], order: list[str] | None = None, schema: StructType | None = None
) -> DataFrame:
    """The current rows of a keyed table written with ``append_version``.

    With the columns given by ``schema``, a table in folders to which no row has been written yet reads as empty.
    """
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, VERSION_FIELD]))
    return latest_rows(reader.parquet(root), keys, order).drop("version")


# Says which write a stored row came from.
VERSION_FIELD = StructField("version", LongType())


def load_results(
    df: DataFrame, root: str, keys: list[str], layout: str = "origin", mode: str = "errorifexists"
) -> None:
    """Store a result table from a batch answer: one version, sorted by ``layout`` then key.

    Sorting by the lookup column keeps each Parquet row group to a narrow
    range of it, so lookups by that column skip most of the data.
    """
    ordered = df.repartitionByRange(layout).sortWithinPartitions(*dict.fromkeys([layout, *keys]))
    ordered.withColumn("version", F.lit(0).cast("bigint")).write.mode(mode).parquet(root)


def lookup_results(
    spark: SparkSession, root: str, keys: list[str], schema: StructType | None = None, **where: object
) -> DataFrame:
    """Current rows of a keyed table, optionally only those equal to ``where`` (pushed to the scan).

    ``schema`` names the result columns; with it a table stored without rows reads as no rows.
    """
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, VERSION_FIELD]))
    versions = reader.parquet(root)
    for name, value in where.items():
        versions = versions.where(F.col(name) == F.lit(value))
    return latest_rows(versions, keys).drop("version")


def _key_part(name: str) -> Column:
    tables = [t for t, keys in RESULT_KEYS.items() if name in keys]
    return F.when(F.col("result_table").isin(tables), F.col(name))


def keyed_writes(writes: DataFrame) -> DataFrame:
    """Result writes of the known tables with the columns outside each table's key set to null."""
    return writes.where(F.col("result_table").isin(list(RESULT_KEYS))).select(
        "result_table",
        F.col("origin"),
        _key_part("dest").alias("dest"),
        _key_part("carrier").alias("carrier"),
        "mean_delay",
        "batch_id",
        "written_at",
        "write_id",
    )


WRITE_KEYS = ["result_table", "origin", "dest", "carrier"]
WRITE_ORDER = ["written_at", "write_id"]


def winning_writes(writes: DataFrame) -> DataFrame:
    """Per (result_table, key), the write with the latest ``written_at``, then the highest ``write_id``.

    Kept with its ``mean_delay`` even when that says "no flights", so that a
    later merge can let it hide an older value.
    """
    return latest_rows(keyed_writes(writes), WRITE_KEYS, WRITE_ORDER)


def current_results(winners: DataFrame) -> DataFrame:
    """Drop keys whose winning write holds no mean (null or the no-flights marker)."""
    has_value = F.col("mean_delay").isNotNull() & (F.col("mean_delay") != F.lit(NO_FLIGHTS))
    return winners.where(has_value).select(*WRITE_KEYS, "mean_delay", "batch_id", "written_at")


def compact_result_writes(writes: DataFrame) -> DataFrame:
    """The current keyed result tables from the log of writes: the latest write per key wins."""
    return current_results(winning_writes(writes))


def write_result_tables(results: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Store compacted results, one folder per result table, rows clustered and sorted by origin."""
    (
        results.repartitionByRange("result_table", "origin")
        .sortWithinPartitions("result_table", "origin", "dest", "carrier")
        .write.mode(mode)
        .partitionBy("result_table")
        .parquet(root)
    )


def preview_results(df: DataFrame, rows: int = 10, title: str | None = None) -> None:
    """Print the first ``rows`` rows of a result on the driver's console, untruncated.

    Only ``rows`` rows are fetched (a limit pushed into the plan), so this is
    safe on a table of any size.
    """
    if title:
        print(title)
    df.show(rows, truncate=False)
