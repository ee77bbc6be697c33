"""Reports on prices, demand and active users over time."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import estimates, price_reports
from ridetide.operators.pricing import price_events
from ridetide.plans.shared_sql import PRICES, TIER
from ridetide.sources import tables
from ridetide.sources.scratch import new_scratch_path

_TOTALS = "sum(demand_count)::BIGINT AS demand_count, sum(supply_count)::BIGINT AS supply_count"
_TIERED_CTE = f"{PRICES}, tiered AS (SELECT *, {TIER} AS tier FROM prices)"


def daily_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, window counts by tier, and peak and demand-weighted mean multipliers per day and zone."""
    return price_reports.build_daily_report(_compute_prices(spark, data_dir))


DAILY_ZONE_REPORT_SQL = f"""
WITH {_TIERED_CTE}
SELECT window_start::DATE AS event_date, zone_id, {_TOTALS},
       count(*) FILTER (tier = 'surge-normal') AS normal_windows,
       count(*) FILTER (tier = 'surge-elevated') AS elevated_windows,
       count(*) FILTER (tier = 'surge-active') AS active_windows,
       count(*) FILTER (is_hotspot) AS hotspot_windows, max(surge_multiplier) AS peak_multiplier,
       first(window_start ORDER BY surge_multiplier DESC, window_start) AS peak_window_start,
       sum(surge_multiplier * demand_count) / nullif(sum(demand_count), 0) AS mean_multiplier
FROM tiered GROUP BY 1, 2
"""


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by driver shortage for each hour."""
    return price_reports.rank_zones_by_shortage(_compute_prices(spark, data_dir))


TOP_ZONES_PER_HOUR_SQL = f"""
WITH {PRICES}, hourly AS (
    SELECT date_trunc('hour', window_start) AS hour_start, zone_id,
           sum(greatest(demand_count - supply_count, 0))::BIGINT AS shortfall, max(surge_multiplier) AS peak_multiplier
    FROM prices GROUP BY ALL
)
SELECT hour_start, (row_number() OVER worst_first)::INT AS rank_no, zone_id, shortfall, peak_multiplier
FROM hourly WHERE shortfall > 0
WINDOW worst_first AS (PARTITION BY hour_start ORDER BY shortfall DESC, peak_multiplier DESC, zone_id NULLS LAST)
QUALIFY rank_no <= 5
"""


def weekly_demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, supply and hotspot frequency by zone, weekday and hour for driver shift planning."""
    return price_reports.build_weekly_heatmap(_compute_prices(spark, data_dir))


WEEKLY_DEMAND_HEATMAP_SQL = f"""
WITH {PRICES}
SELECT zone_id, isodow(window_start)::INT AS weekday_no, hour(window_start)::INT AS hour_of_day,
       count(*) AS window_count, {_TOTALS},
       avg(is_hotspot::INT) AS hotspot_share, avg(surge_multiplier) AS mean_multiplier
FROM prices GROUP BY 1, 2, 3
"""


def hotspot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's consecutive hotspot windows into episodes with their duration and peak multiplier."""
    return price_reports.find_hotspot_episodes(_compute_prices(spark, data_dir))


HOTSPOT_EPISODES_SQL = f"""
WITH {PRICES}, hot AS (
    SELECT *, window_start <> lag(window_end) OVER (PARTITION BY zone_id ORDER BY window_start) AS breaks
    FROM prices WHERE is_hotspot
)
SELECT zone_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
       {_TOTALS}, max(surge_multiplier) AS peak_multiplier
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY zone_id ORDER BY window_start) AS episode FROM hot)
GROUP BY zone_id, episode
"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions between consecutive windows to measure each zone's price stability."""
    return price_reports.count_tier_transitions(_compute_prices(spark, data_dir))


TIER_TRANSITIONS_SQL = f"""
WITH {_TIERED_CTE}
SELECT a.zone_id, a.tier AS from_tier, coalesce(b.tier, 'idle') AS to_tier, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.zone_id, a.tier) AS share
FROM tiered a LEFT JOIN tiered b ON b.window_start = a.window_end AND b.zone_id IS NOT DISTINCT FROM a.zone_id
GROUP BY 1, 2, 3
"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows where demand spikes well above the zone's average over the previous hour."""
    return price_reports.detect_demand_spikes(_compute_prices(spark, data_dir))


DEMAND_SPIKES_SQL = f"""
WITH {PRICES}
SELECT window_start, zone_id, demand_count, coalesce(sum(demand_count) OVER hour_before, 0)::BIGINT AS prior_hour_demand
FROM prices
WINDOW hour_before AS (PARTITION BY zone_id ORDER BY window_start
                       RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING)
QUALIFY demand_count >= 5 AND 4 * demand_count > prior_hour_demand
"""


def supply_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure driver response to price: mean supply and demand by tier, at lags of up to 30 minutes."""
    return price_reports.compute_response_by_tier(_compute_prices(spark, data_dir))


SUPPLY_RESPONSE_SQL = f"""
WITH {_TIERED_CTE}
SELECT tier, lag_windows, count(*) AS group_count,
       avg(coalesce(b.demand_count, 0)) AS mean_demand, avg(coalesce(b.supply_count, 0)) AS mean_supply
FROM (SELECT *, unnest(range(7))::INT AS lag_windows FROM tiered) a
LEFT JOIN prices b
  ON b.window_start = a.window_start + to_minutes(5 * lag_windows) AND b.zone_id IS NOT DISTINCT FROM a.zone_id
GROUP BY ALL
"""


def approx_people_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requesting riders and available drivers per zone and day."""
    return estimates.estimate_daily_active_users(tables.ride_events(spark, data_dir))


def approx_rolling_riders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a rider sketch per zone and day, then use the sketches to estimate rolling weekly distinct riders."""
    sketches = estimates.build_daily_rider_sketches(tables.ride_events(spark, data_dir))
    return estimates.estimate_rolling_weekly_riders(
        tables.write_table(sketches, output or new_scratch_path(spark, "summaries"))
    )


def approx_multiplier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each zone's final multipliers from the surge log."""
    return estimates.estimate_multiplier_quantiles(tables.surge_log(spark, data_dir))


def _compute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_events(tables.ride_events(spark, data_dir))
