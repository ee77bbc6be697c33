"""Streaming wait times, computed by matching each acceptance to its rider's latest request.

A stream-stream join would pair each acceptance with every recent request from the rider, and would delay
unmatched acceptances until the watermark passes. Instead, recent events are stored in a state table under the
checkpoint, and each batch runs an as-of join over the stored and new events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide.functions.clock import seconds_between, add_interval
from ridetide.operators.log_history import newest
from ridetide.operators.ordering import get_last_per_key
from ridetide.operators.pricing import filter_timed_events
from ridetide.operators.rides import MAX_WAIT, match_acceptances, is_match_candidate
from ridetide.operators.wire import decode_messages
from ridetide.rules import STANDARD_RULE
from ridetide.schemas import MESSAGE_KEY, RIDE_EVENT, RIDE_MESSAGE
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.job import StreamJob
from ridetide.streaming.sinks import build_table_sink

_MATCH_FIELDS = ("rider_id", "driver_id", "zone_id", "event_time", "event_type")
_EVENT_SCHEMA = StructType(
    [
        *[RIDE_MESSAGE[name] for name in MESSAGE_KEY],
        *[RIDE_EVENT[name] for name in _MATCH_FIELDS],
    ]
)
_RECENT_EVENT_SCHEMA = StructType([*_EVENT_SCHEMA, RIDE_MESSAGE["arrived_at"]])

MATCH_SCHEMA = _EVENT_SCHEMA[:-1].add("requested_at", "timestamp")


def acceptances_job(
    messages: DataFrame,
    matches: BatchLog,
    checkpoint: str,
    within: timedelta = MAX_WAIT,
    lateness: timedelta = STANDARD_RULE.lateness,
) -> StreamJob:
    """Build a job that appends each acceptance immediately, and again if a better match arrives within ``lateness``.

    Events are evicted from state once they are too old to match any event within the allowed lateness. Eviction
    uses event time capped at arrival time, so a producer whose clock runs ahead cannot evict state early.
    """
    state = VersionedTable(
        messages.sparkSession, f"{checkpoint}/recent_events", _RECENT_EVENT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        candidates = (
            state.read()
            .withColumn("is_new", F.lit(False))
            .union(batch_df.withColumn("is_new", F.lit(True)))
        )
        new_matches = match_acceptances(candidates, within, ["is_new"]).filter(
            F.col("is_new") | F.col("request.is_new")
        )
        matches.append_batch(
            new_matches.withColumn("requested_at", F.col("request.event_time")),
            batch_id,
        )
        matches.roll_up_when_due()
        max_event_time = newest(
            candidates.withColumn("clock", F.least("event_time", "arrived_at")), "clock"
        )
        return candidates.filter(
            add_interval("event_time", within + lateness) >= max_event_time
        )

    events = filter_timed_events(decode_messages(messages, _MATCH_FIELDS)).filter(
        is_match_candidate()
    )
    return StreamJob(
        events.select(_RECENT_EVENT_SCHEMA.names),
        build_table_sink(state, process_batch),
        checkpoint,
        [matches],
    )


def compute_wait_times(matches: BatchLog) -> DataFrame:
    """Return each acceptance with its best matching request and the wait time in seconds."""
    return get_last_per_key(
        matches.read(), MESSAGE_KEY, ["requested_at", "batch_id"]
    ).select(
        *MESSAGE_KEY,
        "rider_id",
        "driver_id",
        "zone_id",
        F.col("event_time").alias("accepted_at"),
        "requested_at",
        seconds_between("requested_at", "event_time").alias("wait_seconds"),
    )
