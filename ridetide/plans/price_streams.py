"""Streaming jobs that compute surge prices from ride messages."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import HOUR, window_index
from ridetide.operators.board import build_cards, get_last_appended_per_zone, zone_order
from ridetide.operators.log_history import get_final_prices
from ridetide.operators.wire import encode_events
from ridetide.plans.shared_sql import (
    COUNTS,
    DECODED,
    HOURLY_LATENESS,
    MULTIPLIER_LABEL,
    MULTIPLIER,
    PRICE_COLUMNS,
    PRICE_JSON,
    PRICES,
    TIER,
)
from ridetide.schemas import PRICE, PRICE_FIELDS
from ridetide.sources import tables
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.feed import write_feed
from ridetide.sources.result_log import ResultLog
from ridetide.sources.scratch import new_scratch_path, temporary_path
from ridetide.sources.topics import FolderTopic
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.late_events import (
    LATE_MESSAGE_SCHEMA,
    corrections,
    build_late_events_job,
    build_lossless_pricing_job,
)
from ridetide.streaming.pricing import (
    board_job,
    closed_windows_job,
    deduplicated_job,
    build_pricing_job,
    sliding_job,
)
from ridetide.streaming.replay import bucket_by_range, replaying
from ridetide.streaming.sinks import PREVIEW_ROWS


def surge_stream_to_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main pricing stream, write to a result log and return the latest version of each window."""
    output = output or new_scratch_path(spark, "pricing")
    log = ResultLog(spark, f"{output}/log")
    messages = tables.read_ride_message_stream(spark, data_dir)
    build_pricing_job(
        messages, log, f"{output}/checkpoint", preview_rows=PREVIEW_ROWS
    ).drain()
    return get_final_prices(log.read())


SURGE_STREAM_TO_LOG_SQL = f"""
WITH {DECODED}
SELECT {PRICE_COLUMNS} FROM (SELECT window_start, zone_id, {COUNTS} FROM timed GROUP BY ALL)
"""


def surge_stream_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages through the pricing stream in hourly micro-batches and return the full changelog."""
    log = _price_in_hourly_batches(
        spark, data_dir, new_scratch_path(spark, "changelog")
    )
    return log.read().select(F.col("batch_id").alias("batch_no"), *PRICE_FIELDS)


SURGE_STREAM_CHANGELOG_SQL = f"""
WITH {DECODED}, {HOURLY_LATENESS}, totals AS (
    SELECT batch_no, window_start, zone_id,
           sum(demand_count) OVER so_far AS demand_count, sum(supply_count) OVER so_far AS supply_count
    FROM (SELECT batch_no, window_start, zone_id, {COUNTS} FROM judged WHERE NOT is_late GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY window_start, zone_id ORDER BY batch_no)
)
SELECT batch_no, {PRICE_COLUMNS} FROM totals
"""


def stream_to_dashboard_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute prices in hourly micro-batches and export the result log as the JSON array that dashboards poll."""
    output = output or new_scratch_path(spark, "feed")
    log = _price_in_hourly_batches(spark, data_dir, output)
    log.free_own()
    return write_feed(log, f"{output}/feed").withColumnRenamed("batch_id", "batch_no")


STREAM_TO_DASHBOARD_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY batch_no, window_start, zone_id NULLS LAST) AS record_no, batch_no,
       {PRICE_JSON} AS line
FROM ({SURGE_STREAM_CHANGELOG_SQL})
"""


def surge_stream_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 3, 15, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Restart the stream from its checkpoint at arrival time ``stop_at`` and return each window's final price."""
    return get_final_prices(_price_in_two_runs(spark, data_dir, stop_at).read())


_TWO_RUNS_CTE = """, runs AS (SELECT *, arrived_at < TIMESTAMPTZ '{stop_at}' AS in_first FROM timed), kept AS (
    SELECT * FROM runs
    WHERE in_first OR coalesce(
        window_start + INTERVAL 10 MINUTE > (SELECT max(event_time) FROM runs WHERE in_first), true)
)"""

SURGE_STREAM_RESTART_SQL = f"""
WITH {DECODED} {_TWO_RUNS_CTE.format(stop_at="2025-03-15 03:02:00+00")}
SELECT {PRICE_COLUMNS} FROM (SELECT window_start, zone_id, {COUNTS} FROM kept GROUP BY ALL)
"""


def surge_stream_clear_log(
    spark: SparkSession,
    data_dir: str,
    clear_at: datetime = datetime(2025, 3, 15, 4, 32, tzinfo=UTC),
) -> DataFrame:
    """Clear the log mid-stream; windows updated afterwards are re-emitted with their cumulative totals."""
    return (
        _price_in_two_runs(spark, data_dir, clear_at, ResultLog.clear)
        .read()
        .select(*PRICE_FIELDS)
    )


SURGE_STREAM_CLEAR_LOG_SQL = f"""
WITH {DECODED} {_TWO_RUNS_CTE.format(stop_at="2025-03-15 04:32:00+00")}
SELECT {PRICE_COLUMNS}
FROM (SELECT window_start, zone_id, {COUNTS} FROM kept GROUP BY ALL HAVING NOT bool_and(in_first))
"""


def publish_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish the archive, run the pricing stream and build zone cards from the log."""
    output = new_scratch_path(spark, "chain")
    log = ResultLog(spark, f"{output}/log")
    with temporary_path(spark, "topic") as path:
        topic = FolderTopic(path)
        topic.publish(encode_events(tables.ride_events(spark, data_dir, spread=True)))
        build_pricing_job(topic.stream(spark), log, f"{output}/checkpoint").drain()
    return build_cards(get_last_appended_per_zone(log.read()), zone_order()).drop(
        "batch_id"
    )


PUBLISH_TO_DASHBOARD_SQL = f"""
WITH {PRICES}
SELECT row_number() OVER (ORDER BY zone_id COLLATE en NULLS LAST, zone_id) AS card_no, zone_id, window_start,
       demand_count, supply_count, surge_multiplier, is_hotspot, {TIER} AS tier, {MULTIPLIER_LABEL} AS surge_label
FROM (SELECT * FROM prices QUALIFY window_start = max(window_start) OVER (PARTITION BY zone_id))
"""


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each window's price once, after the window closes, for consumers that need append-only output."""
    output = output or new_scratch_path(spark, "closed-windows")
    table = BatchLog(spark, f"{output}/prices", PRICE)
    closed_windows_job(
        tables.read_ride_message_stream(spark, data_dir), table, f"{output}/checkpoint"
    ).drain()
    return table.read().select(*PRICE_FIELDS)


STREAM_CLOSED_WINDOWS_SQL = f"""
{SURGE_STREAM_TO_LOG_SQL}
WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM timed)
"""


def stream_deduplicated_surge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the message stream before pricing and return each window's final price."""
    output = output or new_scratch_path(spark, "deduplicated")
    log = ResultLog(spark, f"{output}/log")
    deduplicated_job(
        tables.read_ride_message_stream(spark, data_dir), log, f"{output}/checkpoint"
    ).drain()
    return get_final_prices(log.read())


STREAM_DEDUPLICATED_SURGE_SQL = f"""
WITH {DECODED}, events AS (
    SELECT DISTINCT request_id, rider_id, driver_id, event_type, pickup_lat, pickup_lon,
                    dropoff_lat, dropoff_lon, zone_id, event_time, window_start
    FROM timed
)
SELECT {PRICE_COLUMNS} FROM (SELECT window_start, zone_id, {COUNTS} FROM events GROUP BY ALL)
"""


def stream_sliding_surge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute prices over five-minute windows sliding every minute and return each window's final price."""
    output = output or new_scratch_path(spark, "sliding")
    log = ResultLog(spark, f"{output}/log")
    sliding_job(
        tables.read_ride_message_stream(spark, data_dir), log, f"{output}/checkpoint"
    ).drain()
    return get_final_prices(log.read())


STREAM_SLIDING_SURGE_SQL = f"""
WITH {DECODED}, slid AS (
    SELECT date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start, zone_id, event_type
    FROM timed
)
SELECT {PRICE_COLUMNS} FROM (SELECT window_start, zone_id, {COUNTS} FROM slid GROUP BY ALL)
"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in hourly micro-batches and capture the late events that the pricing stream drops."""
    output = new_scratch_path(spark, "late-events")
    late_log = BatchLog(spark, f"{output}/late", LATE_MESSAGE_SCHEMA)
    with replaying(
        tables.ride_messages(spark, data_dir), window_index("arrived_at", HOUR)
    ) as replay:
        replay.play(
            build_late_events_job(replay.stream, late_log, f"{output}/checkpoint")
        )
    late_df = late_log.read().withColumnRenamed("batch_id", "batch_no")
    return late_df.select(
        "partition_id",
        "msg_offset",
        "batch_no",
        "event_type",
        "zone_id",
        "event_time",
        "window_start",
    )


STREAM_LATE_EVENTS_SQL = f"""
WITH {DECODED}, {HOURLY_LATENESS}
SELECT partition_id, msg_offset, batch_no, event_type, zone_id, event_time, window_start FROM judged WHERE is_late
"""


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices in hourly micro-batches and return corrected and published prices for windows with late events."""
    output = new_scratch_path(spark, "corrections")
    log = ResultLog(spark, f"{output}/log")
    late_log = BatchLog(spark, f"{output}/late", LATE_MESSAGE_SCHEMA)
    with replaying(
        tables.ride_messages(spark, data_dir), window_index("arrived_at", HOUR)
    ) as replay:
        replay.play(
            build_lossless_pricing_job(
                replay.stream, log, late_log, f"{output}/checkpoint"
            )
        )
    return corrections(log, late_log)


LATE_EVENT_CORRECTIONS_SQL = f"""
WITH {DECODED}, {HOURLY_LATENESS}, published AS (
    SELECT window_start AS start, zone_id AS zone, {MULTIPLIER} AS published_multiplier
    FROM (SELECT window_start, zone_id, {COUNTS} FROM judged WHERE NOT is_late GROUP BY ALL)
)
SELECT {PRICE_COLUMNS}, late_count, published_multiplier
FROM (SELECT window_start, zone_id, {COUNTS}, count(*) FILTER (is_late) AS late_count FROM judged GROUP BY ALL)
LEFT JOIN published ON start = window_start AND zone IS NOT DISTINCT FROM zone_id
WHERE late_count > 0
"""


def stream_board_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the latest price per zone into a table so that dashboards do not have to scan the log."""
    output = new_scratch_path(spark, "board")
    board = VersionedTable(spark, f"{output}/board", PRICE)
    messages = tables.ride_messages(spark, data_dir)
    with replaying(
        messages, bucket_by_range(messages, F.unix_micros("arrived_at"), num_batches)
    ) as replay:
        replay.play(board_job(replay.stream, board, f"{output}/checkpoint"))
    return board.read()


STREAM_BOARD_UPSERT_SQL = f"""
{SURGE_STREAM_TO_LOG_SQL}
QUALIFY window_start = max(window_start) OVER (PARTITION BY zone_id)
"""


def _price_in_hourly_batches(
    spark: SparkSession, data_dir: str, output: str
) -> ResultLog:
    log = ResultLog(spark, f"{output}/log")
    with replaying(
        tables.ride_messages(spark, data_dir), window_index("arrived_at", HOUR)
    ) as replay:
        replay.play(build_pricing_job(replay.stream, log, f"{output}/checkpoint"))
    return log


def _price_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime,
    before_restart: Callable[[ResultLog], None] | None = None,
) -> ResultLog:
    output = new_scratch_path(spark, "two-runs")
    log = ResultLog(spark, f"{output}/log")
    with replaying(
        tables.ride_messages(spark, data_dir), F.col("arrived_at") >= stop_at
    ) as replay:
        job = build_pricing_job(replay.stream, log, f"{output}/checkpoint")
        replay.play_one(0, job)
        if before_restart:
            before_restart(log)
        replay.play_one(1, job)
    return log
