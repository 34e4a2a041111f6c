"""Stream sources: a watched folder of message files, or a Kafka topic.

Messages carry ``msg_id``, ``published_at`` and ``value`` (the bracketed
flight). A watched folder is read with Spark's file source, which remembers
the files it has seen in the checkpoint, so a restart reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def publish_to_folder(df: DataFrame, folder: str, order_by: str, files: int) -> None:
    """Drop a stored table into a watched folder as ``files`` files, each a range of ``order_by``.

    Range partitioning keeps each file to one slice of publish time, so a
    reader taking a few files per trigger sees the messages roughly in the
    order they were published.
    """
    df.repartitionByRange(files, order_by).write.mode("errorifexists").parquet(folder)


def publish_in_order(df: DataFrame, folder: str, order_by: str, files: int) -> None:
    """Like ``publish_to_folder``, but the files arrive one after the other, the earliest slice first.

    Streams that forget what lies behind their watermark need this order. The slices are sorted out once,
    in ``<folder>_slices``, and then published from there.
    """
    publish_to_folder(df, f"{folder}_slices", order_by, files)
    spark = df.sparkSession
    for file in sorted(spark.read.schema(df.schema).parquet(f"{folder}_slices").inputFiles()):
        spark.read.schema(df.schema).parquet(file).coalesce(1).write.mode("append").parquet(folder)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Flight messages from Kafka records: the key is the message id, the value the bracketed text."""
    return records.select(
        F.col("key").cast("string").cast("bigint").alias("msg_id"),
        F.col("topic"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Kafka records (``key``, ``value``) of stored messages: the message id as key, the text as value."""
    return messages.select(F.col("msg_id").cast("string").alias("key"), F.col("value"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset; needs the Kafka connector on the classpath.

    The record key carries the message id and the value the bracketed flight.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return from_kafka_records(raw)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send stored messages (``msg_id``, ``value``) to a Kafka topic; needs the Kafka connector.

    The message id becomes the record key, so ``read_kafka_stream`` gives back
    the same ``msg_id`` and text, and a consumer can drop repeats by key.
    """
    (
        to_kafka_records(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
