"""Core surge pricing: count demand and supply per zone and window, then compute prices from the counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.clock import floor_time, add_interval
from ridetide.functions.pricing import (
    demand_count,
    hotspot_flag,
    supply_count,
    surge_multiplier,
)
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE_FIELDS


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time``, which cannot be assigned to a window."""
    return events.filter(F.col("event_time").isNotNull())


def count_by_window(
    events: DataFrame, window_size: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate demand, supply and any ``extra_aggs`` by ``window_start`` and ``zone_id``.

    Any timestamped event creates a group, even if it is neither demand nor supply. Zone IDs are compared exactly,
    null is treated as its own zone, and events are not deduplicated. Partial aggregation runs before the
    shuffle, so a heavily skewed zone shuffles no more rows than any other.
    """
    window_start = floor_time("event_time", window_size).alias("window_start")
    return (
        filter_timed_events(events)
        .groupBy(window_start, "zone_id")
        .agg(demand_count(), supply_count(), *extra_aggs)
    )


def price_counts(counts: DataFrame, rule: PricingRule = STANDARD_RULE) -> DataFrame:
    """Convert batch or streaming window counts into price rows. Extra columns are kept at the end."""
    multiplier = surge_multiplier(rule=rule)
    prices_df = counts.withColumns(
        {
            "window_end": add_interval("window_start", rule.window),
            "surge_multiplier": multiplier,
            "is_hotspot": hotspot_flag(multiplier, rule),
        }
    )
    return prices_df.select(
        *PRICE_FIELDS, *[name for name in counts.columns if name not in PRICE_FIELDS]
    )


def price_events(events: DataFrame, rule: PricingRule = STANDARD_RULE) -> DataFrame:
    """Compute the price for every zone and window with at least one event. Batch mode never drops late events."""
    return price_counts(count_by_window(events, rule.window), rule)
