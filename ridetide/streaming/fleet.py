"""Streaming views of each driver's latest status and availability sessions. Late events are never dropped."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide.functions.clock import add_interval, window_index, utc_date
from ridetide.functions.pricing import is_ping
from ridetide.operators.ordering import get_last_per_key
from ridetide.operators.pricing import filter_timed_events
from ridetide.operators.rides import MAX_PING_GAP
from ridetide.operators.wire import decode_messages
from ridetide.rules import DRIVER_EVENT_TYPES
from ridetide.schemas import MESSAGE_KEY, PRICING_INPUTS
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.job import StreamJob, get_large_state_settings
from ridetide.streaming.sinks import build_log_sink, build_table_sink

DRIVER_STATUS_SCHEMA = (
    StructType()
    .add("driver_id", "string")
    .add("driver_status", "string")
    .add("zone_id", "string")
    .add("last_seen", "timestamp")
    .add("event_count", "long")
)

_DAILY_SESSION_SCHEMA = (
    StructType()
    .add("driver_id", "string")
    .add("ping_date", "date")
    .add("session_start", "timestamp")
    .add("last_ping", "timestamp")
    .add("ping_count", "long")
)


def status_job(messages: DataFrame, updates: BatchLog, checkpoint: str) -> StreamJob:
    """Build a job that appends the status of every driver updated in a batch. The state is one row per driver."""
    events = filter_timed_events(
        decode_messages(messages, ["driver_id", *PRICING_INPUTS])
    )
    driver_events = events.filter(
        F.col("driver_id").isNotNull() & F.col("event_type").isin(*DRIVER_EVENT_TYPES)
    )
    latest_event = F.max(F.struct("event_time", *MESSAGE_KEY, "event_type", "zone_id"))
    driver_status = driver_events.groupBy("driver_id").agg(
        latest_event["event_type"].alias("driver_status"),
        latest_event["zone_id"].alias("zone_id"),
        latest_event["event_time"].alias("last_seen"),
        F.count("*").alias("event_count"),
    )
    return StreamJob(
        driver_status,
        build_log_sink(updates),
        checkpoint,
        [updates],
        get_large_state_settings(messages.sparkSession),
    )


def get_latest_driver_status(updates: BatchLog) -> DataFrame:
    """Return each driver's status from the latest batch that updated it."""
    return get_last_per_key(updates.read(), ["driver_id"], ["batch_id"]).select(
        DRIVER_STATUS_SCHEMA.names
    )


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``sessions_job``: sessions split at midnight UTC and partitioned by date."""
    return VersionedTable(spark, path, _DAILY_SESSION_SCHEMA, partition_by="ping_date")


def sessions_job(
    messages: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    gap: timedelta = MAX_PING_GAP,
) -> StreamJob:
    """Build a job that sessionizes driver pings at most ``gap`` apart. Open sessions are included.

    Spark's streaming session windows either drop late pings and withhold open sessions, or retain and rewrite
    the full history in every batch. Here a ping of any age can extend or merge sessions, and a batch rewrites only
    the affected date partitions.
    """

    def update_sessions(pings: DataFrame, _batch_id: int) -> DataFrame:
        # Pings in a window of length gap share a session, so pre-aggregate to one row even for a stuck device.
        partial_sessions = pings.groupBy(
            "driver_id", "ping_date", window_index("event_time", gap)
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_ping"),
            F.count("*").alias("ping_count"),
        )
        dates = {
            row.ping_date for row in pings.select("ping_date").distinct().collect()
        }
        return _merge_sessions(
            table.read(dates).union(
                partial_sessions.select(_DAILY_SESSION_SCHEMA.names)
            ),
            ["driver_id", "ping_date"],
            gap,
        )

    events = filter_timed_events(
        decode_messages(messages, ["driver_id", "event_type", "event_time"])
    )
    valid_pings = events.filter(is_ping() & F.col("driver_id").isNotNull())
    pings_with_date = valid_pings.select(
        "driver_id", "event_time", utc_date("event_time").alias("ping_date")
    )
    return StreamJob(
        pings_with_date, build_table_sink(table, update_sessions), checkpoint, [table]
    )


def read_merged_sessions(
    table: VersionedTable, gap: timedelta = MAX_PING_GAP
) -> DataFrame:
    """Read all stored sessions, merging those that were split at midnight."""
    return _merge_sessions(table.read(), ["driver_id"], gap)


def _merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    previous_end = F.max("last_ping").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = sessions.withColumn(
        "breaks", F.col("session_start") > add_interval(previous_end, gap)
    )
    return (
        with_boundaries.withColumn("session_no", F.count_if("breaks").over(window_spec))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_ping").alias("last_ping"),
            F.sum("ping_count").alias("ping_count"),
        )
        .drop("session_no")
    )
