"""Jobs that detect data quality issues in the event archive and measure their impact on prices."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import estimates, event_quality
from ridetide.plans.shared_sql import (
    COUNTS,
    HAVERSINE_METRES,
    MULTIPLIER,
    PRICES,
    VALID_POINT,
    WINDOW_START,
)
from ridetide.schemas import EVENT_FIELDS
from ridetide.sources import tables
from ridetide.sources.scratch import new_scratch_path


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count and cardinality of each event field by event type."""
    return event_quality.profile_fields(tables.ride_events(spark, data_dir))


EVENT_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT event_type, '{name}' AS field_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count
        FROM ride_events GROUP BY event_type"""
    for name in EVENT_FIELDS
    if name != "event_type"
)


def dedupe_ride_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the archive, flagging distinct events that share a request ID."""
    events = event_quality.deduplicate(tables.ride_events(spark, data_dir))
    return tables.write_table(events, output or new_scratch_path(spark, "events"))


DEDUPE_RIDE_EVENTS_SQL = """
SELECT *, count(request_id) OVER (PARTITION BY request_id) > 1 AS id_clash
FROM (SELECT *, count(*) AS copy_count FROM ride_events GROUP BY ALL)
"""


def duplicate_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose price changes when events are deduplicated."""
    return event_quality.compute_duplicate_impact(tables.ride_events(spark, data_dir))


DUPLICATE_PRICE_IMPACT_SQL = f"""
WITH {PRICES}, clean AS (
    SELECT *, {MULTIPLIER} AS clean_multiplier
    FROM (SELECT {WINDOW_START} AS window_start, zone_id, {COUNTS}
          FROM (SELECT DISTINCT * FROM ride_events) GROUP BY ALL)
)
SELECT p.window_start, p.zone_id, p.demand_count, p.supply_count, surge_multiplier,
       c.demand_count AS clean_demand_count, c.supply_count AS clean_supply_count, clean_multiplier,
       is_hotspot <> (clean_multiplier > 2) AS hotspot_changed
FROM prices p JOIN clean c ON c.window_start = p.window_start AND c.zone_id IS NOT DISTINCT FROM p.zone_id
WHERE surge_multiplier <> clean_multiplier
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed-wide outages: gaps between consecutive events that are longer than one window."""
    return event_quality.silences(tables.ride_events(spark, data_dir))


FEED_GAPS_SQL = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT lag(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end FROM ride_events)
WHERE gap_seconds > 300
"""


def driver_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver pings that imply an impossible speed, since faulty or spoofed positions distort supply."""
    return event_quality.find_position_jumps(tables.ride_events(spark, data_dir))


DRIVER_POSITION_JUMPS_SQL = f"""
WITH pings AS (
    SELECT DISTINCT driver_id, event_time, pickup_lat, pickup_lon FROM ride_events
    WHERE event_type = 'driver_available' AND driver_id IS NOT NULL AND event_time IS NOT NULL
      AND {VALID_POINT.format(point="pickup")}
), steps AS (
    SELECT *, lag(pings) OVER (PARTITION BY driver_id ORDER BY event_time, pickup_lat, pickup_lon) AS earlier
    FROM pings
)
SELECT * EXCLUDE (earlier), earlier.event_time AS previous_time, {HAVERSINE_METRES.format(a="earlier", b="steps")} AS distance_m
FROM steps
WHERE distance_m > 1000 AND distance_m * 3.6 > 200 * (epoch_us(event_time) - epoch_us(previous_time)) / 1e6
"""


def approx_heavy_pingers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: drivers that send at least 0.5% of all pings, inflating supply and lowering prices."""
    return estimates.find_heavy_hitter_drivers(tables.ride_events(spark, data_dir))


APPROX_HEAVY_PINGERS_SQL = """
SELECT driver_id, count(*) AS ping_estimate, (sum(count(*)) OVER ())::BIGINT AS total_pings
FROM ride_events WHERE event_type = 'driver_available' AND driver_id IS NOT NULL GROUP BY driver_id
QUALIFY 200 * ping_estimate >= total_pings
"""
