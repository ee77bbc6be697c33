"""Topics of ride messages: a Kafka topic, a folder of JSON lines, or a Parquet archive of a topic.

Each yields one row per message, with ``partition_id``, ``msg_offset`` and ``arrived_at`` (all null for a folder
topic) and the JSON text in ``payload``.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.schemas import RIDE_MESSAGE
from ridetide.sources.files import Folder

KAFKA_FORMAT = "kafka"
DEFAULT_TOPIC = "topic1"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the session's classpath.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` or security settings.
    """

    brokers: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the consumer options. By default, a stream without a checkpoint starts at the earliest offset."""
        consumer_options = {"subscribe": self.topic, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.brokers,
            **consumer_options,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the producer options. By default, a send needs acks from all in-sync replicas and gets three retries."""
        producer_options = {
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            **producer_options,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, using all cores regardless of its partition count."""
        reader = spark.readStream.format(KAFKA_FORMAT).option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.options(**self.read_options()).load())

    def publish(self, messages: DataFrame) -> None:
        """Send each ``payload`` as an unkeyed UTF-8 message, directly from the executors."""
        values = messages.select(F.col("payload").alias("value"))
        values.write.format(KAFKA_FORMAT).options(**self.write_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A folder of text files with one message per line, for running without a broker."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the lines of existing and newly added files as a stream."""
        return _from_lines(spark.readStream.options(**self.options).text(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far."""
        return _from_lines(spark.read.text(self.path))

    def publish(self, messages: DataFrame) -> None:
        """Append the messages as new files, one ``payload`` per line."""
        messages.select("payload").write.mode("append").text(self.path)


@dataclass(frozen=True)
class ArchivedTopic:
    """A Parquet table of messages, stored in one or more files."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the archived messages as a stream."""
        path = self.path
        if Folder(spark, path).is_file():
            # The file stream source needs a folder or a glob, so use a glob that matches only this file.
            parent, name = posixpath.split(path)
            path = posixpath.join(parent, f"{{{name}}}")
        return (
            spark.readStream.schema(RIDE_MESSAGE).options(**self.options).parquet(path)
        )


Source = KafkaTopic | FolderTopic | ArchivedTopic
Target = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the ride message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _from_lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("value").alias("payload")).to(RIDE_MESSAGE)
