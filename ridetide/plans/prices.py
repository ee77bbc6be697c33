"""Batch pricing jobs: maintain the price history table and evaluate alternative pricing rules."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import price_variants
from ridetide.operators.pricing import price_events
from ridetide.plans.shared_sql import (
    COUNTS,
    DECODED,
    GRID,
    GRID_COL,
    GRID_ROW,
    MULTIPLIER,
    ON_GRID,
    PRICE_COLUMNS,
    PRICES,
    RATIO,
    WINDOW_START,
)
from ridetide.sources import tables
from ridetide.sources.price_table import PriceTable
from ridetide.sources.scratch import new_scratch_path


def surge_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the date-partitioned price history using the stream's pricing rules. Reruns overwrite it."""
    history = PriceTable(spark, output or new_scratch_path(spark, "prices"))
    history.backfill(price_events(tables.ride_events(spark, data_dir)))
    return history.read()


SURGE_BACKFILL_SQL = f"WITH {PRICES} SELECT * FROM prices"


def merge_topic_into_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge topic messages into the price history, upserting the affected windows."""
    history = PriceTable(spark, output or new_scratch_path(spark, "prices"))
    if history.is_new():
        history.backfill(price_events(tables.ride_events(spark, data_dir)))
    history.merge_messages(tables.ride_messages(spark, data_dir))
    return history.read_with_actions()


MERGE_TOPIC_INTO_PRICES_SQL = f"""
WITH {DECODED}, events AS (
    SELECT {WINDOW_START} AS window_start, zone_id, event_type, true AS archived
    FROM ride_events WHERE event_time IS NOT NULL
    UNION ALL SELECT window_start, zone_id, event_type, false FROM timed
)
SELECT {PRICE_COLUMNS}, action
FROM (SELECT window_start, zone_id, {COUNTS},
             CASE WHEN bool_and(archived) THEN 'keep' WHEN bool_or(archived) THEN 'update' ELSE 'insert' END AS action
      FROM events GROUP BY ALL)
"""


def capped_demand_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw demand-to-supply ratio for windows where it exceeds the price cap."""
    return price_variants.find_capped_windows(tables.ride_events(spark, data_dir))


CAPPED_DEMAND_RATIO_SQL = f"""
WITH {PRICES}
SELECT window_start, zone_id, demand_count, supply_count, {RATIO} AS demand_ratio FROM prices WHERE {RATIO} > 5
"""


def surge_multi_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices at 1-minute, 15-minute, hourly and daily grain to compare the effect of window size."""
    return price_variants.price_by_window_size(
        tables.ride_events(spark, data_dir), (1, 15, 60, 1440)
    )


SURGE_MULTI_GRAIN_SQL = f"""
SELECT window_minutes, window_start, window_start + to_minutes(window_minutes) AS window_end, zone_id,
       demand_count, supply_count, {MULTIPLIER} AS surge_multiplier, {MULTIPLIER} > 2 AS is_hotspot
FROM (SELECT window_minutes, time_bucket(to_minutes(window_minutes), event_time) AS window_start, zone_id, {COUNTS}
      FROM (SELECT *, unnest([1, 15, 60, 1440]) AS window_minutes FROM ride_events WHERE event_time IS NOT NULL)
      GROUP BY ALL)
"""


def surge_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly demand, supply and price at zone, grid row and city level."""
    return price_variants.price_by_area(tables.ride_events(spark, data_dir))


SURGE_AREA_ROLLUP_SQL = f"""
WITH areas AS (
    SELECT date_trunc('hour', event_time) AS hour_start, event_type, unnest(['zone', 'row', 'city']) AS area_level,
           unnest([zone_id, if({ON_GRID}, zone_id[6], 'other'), 'all']) AS area
    FROM ride_events WHERE event_time IS NOT NULL
)
SELECT *, {MULTIPLIER} AS surge_multiplier FROM (SELECT hour_start, area_level, area, {COUNTS} FROM areas GROUP BY ALL)
"""


def surge_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly price series per grid zone for maps and charts."""
    return price_variants.compute_dense_hourly_prices(
        tables.ride_events(spark, data_dir)
    )


SURGE_DENSE_SERIES_SQL = f"""
WITH {GRID}, hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT date_trunc('day', event_time) AS day FROM ride_events WHERE event_time IS NOT NULL)
), counts AS (
    SELECT zone_id, hour_start, {COUNTS}, count(event_time) > 0 AS has_events
    FROM (SELECT unnest((SELECT list(zone_id) FROM grid)) AS zone_id, hour_start FROM hours)
    LEFT JOIN (SELECT *, date_trunc('hour', event_time) AS hour_start FROM ride_events) USING (zone_id, hour_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (has_events), {MULTIPLIER} AS surge_multiplier, has_events FROM counts
"""


def surge_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices from distinct rider and driver counts so that retries and repeated pings have no effect."""
    return price_variants.price_by_distinct_users(tables.ride_events(spark, data_dir))


SURGE_DISTINCT_PEOPLE_SQL = f"""
SELECT window_start, zone_id, rider_count, driver_count,
       least(greatest(rider_count / greatest(driver_count, 1), 1), 5) AS people_multiplier,
       {MULTIPLIER} AS surge_multiplier
FROM (SELECT {WINDOW_START} AS window_start, zone_id, {COUNTS},
             count(DISTINCT rider_id) FILTER (event_type = 'ride_request') AS rider_count,
             count(DISTINCT driver_id) FILTER (event_type = 'driver_available') AS driver_count
      FROM ride_events WHERE event_time IS NOT NULL GROUP BY ALL)
"""


def surge_neighbour_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices from counts pooled with neighbouring zones to reduce discontinuities at zone boundaries."""
    return price_variants.price_with_neighbours(tables.ride_events(spark, data_dir))


SURGE_NEIGHBOUR_POOLED_SQL = f"""
WITH {PRICES}, cells AS (SELECT *, {GRID_ROW} AS y, {GRID_COL} AS x FROM prices WHERE {ON_GRID})
SELECT own.window_start, own.zone_id, own.surge_multiplier,
       sum(near.demand_count)::BIGINT AS pooled_demand, sum(near.supply_count)::BIGINT AS pooled_supply,
       least(greatest(pooled_demand / greatest(pooled_supply, 1), 1), 5) AS pooled_multiplier
FROM cells own
JOIN cells near ON near.window_start = own.window_start AND abs(near.y - own.y) <= 1 AND abs(near.x - own.x) <= 1
GROUP BY 1, 2, 3
"""


def smoothed_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each zone's multiplier to reduce price volatility."""
    return price_variants.compute_smoothed_prices(tables.ride_events(spark, data_dir))


SMOOTHED_MULTIPLIER_SQL = f"""
WITH RECURSIVE {PRICES}, series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY window_start) AS place FROM prices
), blended AS (
    SELECT place, window_start, zone_id, surge_multiplier, surge_multiplier AS smoothed FROM series WHERE place = 1
    UNION ALL
    SELECT s.place, s.window_start, s.zone_id, s.surge_multiplier, 0.3 * s.surge_multiplier + 0.7 * b.smoothed
    FROM blended b JOIN series s ON s.place = b.place + 1 AND s.zone_id IS NOT DISTINCT FROM b.zone_id
)
SELECT * EXCLUDE (place) FROM blended
"""


def pricing_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative price caps and hotspot thresholds to evaluate them before changing the pricing rule."""
    return price_variants.compare_rules(
        tables.ride_events(spark, data_dir), (2, 3, 5, 8), (1.5, 2, 3)
    )


PRICING_WHAT_IF_SQL = f"""
WITH {PRICES}, rules AS (
    SELECT price_cap, unnest([1.5, 2, 3])::DOUBLE AS hotspot_threshold
    FROM (SELECT unnest([2, 3, 5, 8])::DOUBLE AS price_cap)
), repriced AS (
    SELECT rules.*, demand_count, {RATIO} AS ratio, if(ratio < 1, 1, if(ratio > price_cap, price_cap, ratio)) AS price
    FROM rules LEFT JOIN prices ON true
)
SELECT price_cap, hotspot_threshold, count(ratio) AS group_count,
       count(*) FILTER (price > hotspot_threshold) AS hotspot_groups,
       count(*) FILTER (ratio > price_cap) AS capped_groups,
       coalesce(sum(demand_count) FILTER (price > hotspot_threshold), 0)::BIGINT AS hotspot_requests,
       sum(price * demand_count) / nullif(sum(demand_count), 0) AS mean_multiplier
FROM repriced GROUP BY ALL
"""
