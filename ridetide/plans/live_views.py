"""Streaming jobs that track zones, drivers and riders rather than prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.plans.shared_sql import DECODED
from ridetide.sources import tables
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.scratch import new_scratch_path
from ridetide.streaming import fleet
from ridetide.streaming.acceptances import (
    MATCH_SCHEMA,
    acceptances_job,
    compute_wait_times,
)
from ridetide.streaming.alerts import ALERT_SCHEMA, build_alerts_job
from ridetide.streaming.replay import bucket_by_range, replaying


def stream_hotspot_alerts(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream the price log and emit an alert whenever a zone becomes, or stops being, a hotspot."""
    output = new_scratch_path(spark, "alerts")
    alerts = BatchLog(spark, f"{output}/alerts", ALERT_SCHEMA)
    prices = tables.surge_log(spark, data_dir)
    with replaying(
        prices, bucket_by_range(prices, F.col("batch_id"), batches)
    ) as replay:
        replay.play(build_alerts_job(replay.stream, alerts, f"{output}/checkpoint"))
    return (
        alerts.read()
        .select(ALERT_SCHEMA.names)
        .withColumnRenamed("price_batch_id", "batch_id")
    )


STREAM_HOTSPOT_ALERTS_SQL = """
WITH counted AS (
    SELECT * FROM (SELECT DISTINCT * FROM surge_log)
    QUALIFY window_start = max(window_start) OVER (PARTITION BY zone_id ORDER BY batch_id, window_start)
)
SELECT zone_id, batch_id, window_start, if(is_hotspot, 'start', 'end') AS alert, surge_multiplier
FROM counted
QUALIFY is_hotspot <> lag(is_hotspot, 1, false) OVER (PARTITION BY zone_id ORDER BY batch_id, window_start)
"""


def stream_driver_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the stream of driver availability pings, including sessions that are still open."""
    output = output or new_scratch_path(spark, "sessions")
    sessions = fleet.session_table(spark, f"{output}/sessions")
    fleet.sessions_job(
        tables.read_ride_message_stream(spark, data_dir),
        sessions,
        f"{output}/checkpoint",
    ).drain()
    return fleet.read_merged_sessions(sessions)


STREAM_DRIVER_SESSIONS_SQL = f"""
WITH {DECODED}, pings AS (
    SELECT driver_id, event_time,
           event_time > lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) + INTERVAL 5 MINUTE
               AS breaks
    FROM timed WHERE event_type = 'driver_available' AND driver_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY driver_id ORDER BY event_time) AS session_no FROM pings
)
SELECT driver_id, min(event_time) AS session_start, max(event_time) AS last_ping, count(*) AS ping_count
FROM numbered GROUP BY driver_id, session_no
"""


def stream_request_acceptances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each acceptance in the stream to its rider's request to compute live wait times."""
    output = output or new_scratch_path(spark, "acceptances")
    matches = BatchLog(spark, f"{output}/matches", MATCH_SCHEMA)
    acceptances_job(
        tables.read_ride_message_stream(spark, data_dir),
        matches,
        f"{output}/checkpoint",
    ).drain()
    return compute_wait_times(matches)


STREAM_REQUEST_ACCEPTANCES_SQL = f"""
WITH {DECODED}, matched AS (
    SELECT partition_id, msg_offset, rider_id, driver_id, zone_id, event_time AS accepted_at,
           (SELECT max(r.event_time) FROM timed r
            WHERE r.event_type = 'ride_request' AND r.rider_id = a.rider_id
              AND r.event_time BETWEEN a.event_time - INTERVAL 10 MINUTE AND a.event_time) AS requested_at
    FROM timed a WHERE event_type = 'ride_accepted'
)
SELECT *, (epoch_us(accepted_at) - epoch_us(requested_at)) / 1e6 AS wait_seconds FROM matched
"""


def stream_driver_status(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Track every driver's latest status and zone, as a live view of the fleet."""
    output = new_scratch_path(spark, "fleet")
    updates = BatchLog(spark, f"{output}/updates", fleet.DRIVER_STATUS_SCHEMA)
    messages = tables.ride_messages(spark, data_dir)
    with replaying(
        messages, bucket_by_range(messages, F.unix_micros("arrived_at"), batches)
    ) as replay:
        replay.play(fleet.status_job(replay.stream, updates, f"{output}/checkpoint"))
    return fleet.get_latest_driver_status(updates)


STREAM_DRIVER_STATUS_SQL = f"""
WITH {DECODED}
SELECT driver_id, event_type AS driver_status, zone_id, event_time AS last_seen,
       count(*) OVER (PARTITION BY driver_id) AS event_count
FROM timed
WHERE driver_id IS NOT NULL AND event_type IN ('driver_available', 'ride_accepted', 'ride_started', 'ride_completed')
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_time DESC, partition_id DESC, msg_offset DESC) = 1
"""
