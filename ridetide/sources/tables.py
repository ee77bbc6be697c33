"""The five input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder).

Jobs that parse or serialize JSON for every row pass ``spread`` to repartition small tables across all cores.
Large tables are never shuffled for this purpose.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridetide import schemas
from ridetide.sources.files import repartition_if_small
from ridetide.sources.topics import ArchivedTopic


def ride_events(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the archive of decoded events."""
    return read(spark, f"{data_dir}/ride_events.parquet", schemas.RIDE_EVENT, spread)


def ride_messages(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the raw topic messages, as received by a consumer."""
    return read(
        spark, f"{data_dir}/ride_messages.parquet", schemas.RIDE_MESSAGE, spread
    )


def read_ride_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages as a stream, from the beginning."""
    path = f"{data_dir}/ride_messages.parquet"
    return repartition_if_small(ArchivedTopic(path).stream(spark), path)


def surge_log(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the full history of price updates emitted by a pricing stream."""
    return read(spark, f"{data_dir}/surge_log.parquet", schemas.LOG_ROW, spread)


def log_objects(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the older logs, stored as whole text objects."""
    return read(spark, f"{data_dir}/log_objects.parquet", schemas.LOG_OBJECT, spread)


def board_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone cards shown on open dashboards."""
    return read(spark, f"{data_dir}/board_cards.parquet", schemas.BOARD_CARD)


def read(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    df = spark.read.schema(schema).parquet(path)
    return repartition_if_small(df, path) if spread else df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return read(df.sparkSession, path, df.schema)
