"""Intermediate tables in shared storage: they cut lineage and outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from flightlens.plans.common import shared_folder


#: Spark's setting that removes a query's shuffle files as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting of how many rows a Python worker gets at a time.
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(frame: DataFrame, name: str, batch: int | None = None) -> DataFrame:
    """``frame`` written once as Parquet in the cluster's shared folder and read back.

    Reading back also gives Spark the true size, so a small table can be broadcast in later joins.
    The shuffle files behind the table are removed once it is written. ``batch`` is the number of rows
    that Python functions get at a time; small batches of long rows save memory.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    settings = {_CLEANUP: "true"} | ({_BATCH: str(batch)} if batch else {})
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        frame.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(frame.schema).parquet(path)
