"""Message topics, backed by Kafka (`kafka://host:port/name`) or by a Parquet log directory.

Both are read as a stream of `message_id`, `logged_at` and `payload`. Kafka requires Spark's
spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from airprox import schemas
from airprox.functions import clock
from airprox.sources.files import Folder

KAFKA_SCHEME = "kafka://"


def kafka_address(topic: str) -> tuple[str, str] | None:
    """Parse a Kafka URI into its brokers and topic name, or return None for a directory path."""
    if not topic.startswith(KAFKA_SCHEME):
        return None
    brokers, _, name = topic.removeprefix(KAFKA_SCHEME).partition("/")
    if not brokers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, got {topic}")
    return brokers, name


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving `message_id` from the partition and offset."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) | offset AS message_id",
        f"{clock.EPOCH} + unix_micros(timestamp) * {clock.MICROSECOND} AS logged_at",
        "string(value) AS payload",
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    )


def read_topic(
    spark: SparkSession, topic: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a topic as a stream. Without a checkpoint, Kafka is read from the latest offsets and a directory from the beginning."""
    if address := kafka_address(topic):
        options = {
            "kafka.bootstrap.servers": address[0],
            "subscribe": address[1],
            "startingOffsets": "latest",
        }
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    return stream_parquet(spark, topic, schemas.POSITION_MESSAGES, files_per_batch)


def topic_writer(messages: DataFrame, topic: str) -> DataStreamWriter:
    """Return a writer that publishes unkeyed payloads: at least once to Kafka, exactly once to a directory.

    The directory sink retains all message columns.
    """
    if address := kafka_address(topic):
        options = {
            "kafka.bootstrap.servers": address[0],
            "topic": address[1],
            "kafka.acks": "all",
        }
        return (
            messages.selectExpr("payload AS value")
            .writeStream.format("kafka")
            .options(**options)
        )
    return messages.writeStream.format("parquet").option("path", topic)
