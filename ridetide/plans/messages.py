"""Topic jobs: publish, decode, validate and monitor messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.operators import estimates, topic_health
from ridetide.operators.wire import decode_messages, encode_events
from ridetide.plans.shared_sql import DECODED, ON_GRID
from ridetide.schemas import EVENT_FIELDS, MESSAGE_KEY
from ridetide.sources import tables
from ridetide.sources.scratch import materialize, new_scratch_path
from ridetide.sources.topics import FolderTopic


def publish_ride_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish archived events to a folder topic in the producers' wire format and return its decoded messages."""
    topic = FolderTopic(output or new_scratch_path(spark, "topic"))
    topic.publish(encode_events(tables.ride_events(spark, data_dir, spread=True)))
    return decode_messages(topic.read(spark)).select(
        "payload", *EVENT_FIELDS[:-1], "event_time_text"
    )


def decode_ride_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode every message into a typed event in permissive mode and write the events to a table."""
    events = _read_decoded_messages(spark, data_dir).select(*MESSAGE_KEY, *EVENT_FIELDS)
    return tables.write_table(events, output or new_scratch_path(spark, "events"))


DECODE_RIDE_MESSAGES_SQL = f"""
WITH {DECODED}
SELECT partition_id, msg_offset, request_id, rider_id, driver_id, event_type,
       pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, zone_id, event_time
FROM decoded
"""


def strict_time_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the hourly loads with no malformed event times and return each load's validation result."""
    messages = tables.ride_messages(spark, data_dir, spread=True)
    validation_results = materialize(topic_health.validate_loads(messages))
    events = decode_messages(
        topic_health.filter_accepted_loads(messages, validation_results),
        strict_time=True,
    )
    tables.write_table(
        events.select(*MESSAGE_KEY, *EVENT_FIELDS),
        output or new_scratch_path(spark, "events"),
    )
    return validation_results


STRICT_TIME_GATE_SQL = f"""
WITH {DECODED}
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS message_count,
       count(*) FILTER (is_bad) AS bad_time_count,
       first(time_text ORDER BY arrived_at, partition_id, msg_offset) FILTER (is_bad) AS first_bad_text,
       NOT bool_or(is_bad) AS accepted
FROM (SELECT *, time_text IS NOT NULL AND event_time IS NULL AS is_bad FROM decoded) GROUP BY arrival_hour
"""


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid events, quarantine invalid messages and return the latter with their rejection reasons.

    A single write produces the ``verdict=accepted`` and ``verdict=rejected`` output partitions, so each
    message is parsed once and written to exactly one partition. Only rejected messages keep their payload.
    """
    validated = _read_decoded_messages(spark, data_dir).withColumn(
        "reason", topic_health.rejection_reason()
    )
    is_rejected = F.col("reason").isNotNull()
    routed = validated.select(
        *MESSAGE_KEY,
        *EVENT_FIELDS,
        "reason",
        F.when(is_rejected, F.col("payload")).alias("payload"),
        F.when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
    )
    stored = tables.write_table(
        routed, output or new_scratch_path(spark, "validated"), partition_by=["verdict"]
    )
    return stored.filter(F.col("verdict") == "rejected").select(
        *MESSAGE_KEY, "reason", "payload"
    )


QUARANTINE_MESSAGES_SQL = rf"""
WITH {DECODED}
SELECT partition_id, msg_offset,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN time_text IS NULL THEN 'no_time'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN ({ON_GRID}) IS NOT TRUE THEN 'bad_zone'
            WHEN (event_type IN ('ride_request', 'driver_available', 'ride_accepted', 'ride_started',
                                 'ride_completed')) IS NOT TRUE THEN 'bad_type' END AS reason,
       payload
FROM decoded WHERE reason IS NOT NULL
"""


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume and offset gaps per topic partition to detect skew and message loss."""
    return topic_health.audit_partitions(tables.ride_messages(spark, data_dir))


TOPIC_PARTITION_AUDIT_SQL = """
SELECT partition_id, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS message_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       coalesce(sum(skipped), 0)::BIGINT AS skipped_offsets, count(*) FILTER (skipped > 0) AS gap_count
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS skipped
      FROM ride_messages)
GROUP BY ALL
"""


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each candidate watermark delay would drop, to help tune the stream's watermark."""
    decoded = _read_decoded_messages(spark, data_dir, ["zone_id", "event_time"])
    return topic_health.compute_lateness_losses(decoded, (0, 1, 5, 15, 60))


LATENESS_ALLOWANCE_SWEEP_SQL = f"""
WITH {DECODED}, seen AS (
    SELECT *, max(event_time) OVER (
                  ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed
), judged AS (
    SELECT *, window_start + to_minutes(5 + allowance_minutes) <= newest AS is_lost
    FROM (SELECT unnest([0, 1, 5, 15, 60]) AS allowance_minutes) LEFT JOIN seen ON true
)
SELECT allowance_minutes, count(event_time) AS event_count, count(*) FILTER (is_lost) AS lost_count,
       count(DISTINCT (window_start, zone_id)) FILTER (is_lost) AS affected_groups
FROM judged GROUP BY allowance_minutes
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles to monitor the margin against the watermark delay."""
    return estimates.estimate_delay_quantiles(
        _read_decoded_messages(spark, data_dir, ["event_time"])
    )


def _read_decoded_messages(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    return decode_messages(tables.ride_messages(spark, data_dir, spread=True), fields)
