"""Pricing variants that use alternative window sizes, areas, distinct user counts and rules.

Each variant aggregates the events once, at the finest grain needed, and derives its results from those counts.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import floor_div, grid
from ridetide.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    window_index,
    window_start_from_index,
)
from ridetide.functions.pricing import (
    demand_supply_ratio,
    hotspot_flag,
    is_ping,
    is_request,
    demand_supply_sums,
    surge_multiplier,
)
from ridetide.operators.pricing import (
    count_by_window,
    price_events,
    filter_timed_events,
)
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE_KEY
from ridetide.sources.scratch import materialize

# Smoothing rescales values by up to this many orders of magnitude, well within the range of a double.
_SMOOTHING_DECADES = 150


def price_by_window_size(
    events: DataFrame, sizes_minutes: Sequence[int], rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute prices for several window sizes, rolling up the counts to each size."""
    base_counts_df = count_by_window(events, math.gcd(*sizes_minutes) * MINUTE)
    exploded_df = base_counts_df.withColumn(
        "window_minutes", F.explode(F.lit(sorted(set(sizes_minutes))))
    )
    minute = window_index("window_start", MINUTE)
    first_minute = (minute - F.pmod(minute, "window_minutes")).alias("first_minute")
    multiplier = surge_multiplier(rule=rule)
    return (
        exploded_df.groupBy("window_minutes", first_minute, "zone_id")
        .agg(*demand_supply_sums())
        .select(
            "window_minutes",
            window_start_from_index("first_minute", MINUTE).alias("window_start"),
            window_start_from_index(
                F.col("first_minute") + F.col("window_minutes"), MINUTE
            ).alias("window_end"),
            "zone_id",
            "demand_count",
            "supply_count",
            multiplier.alias("surge_multiplier"),
            hotspot_flag(multiplier, rule).alias("is_hotspot"),
        )
    )


def price_by_area(events: DataFrame, rule: PricingRule = STANDARD_RULE) -> DataFrame:
    """Compute hourly prices for each zone, each grid row and the whole city."""
    area_by_level = F.create_map(
        *(F.lit("zone"), F.col("zone_id")),
        *(F.lit("row"), F.coalesce(grid.row_letter(), F.lit("other"))),
        *(F.lit("city"), F.lit("all")),
    )
    hourly_df = count_by_window(events, HOUR).select(
        "*", F.explode(area_by_level).alias("area_level", "area")
    )
    totals_df = hourly_df.groupBy(
        F.col("window_start").alias("hour_start"), "area_level", "area"
    ).agg(*demand_supply_sums())
    return totals_df.withColumn("surge_multiplier", surge_multiplier(rule=rule))


def compute_dense_hourly_prices(
    events: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute a price for every grid zone and hour on each UTC date that has at least one event."""
    hourly_df = materialize(
        count_by_window(events, HOUR).withColumnRenamed("window_start", "hour_start")
    )
    first_hour = (floor_div(window_index("hour_start", HOUR), 24) * 24).alias(
        "first_hour"
    )
    days_df = hourly_df.select(first_hour).distinct()
    hours_df = days_df.select(
        F.explode(F.sequence("first_hour", F.col("first_hour") + 23)).alias("hour_no")
    )
    cells_df = hours_df.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(grid.CELLS - 1)))
    )
    spine_df = cells_df.select(
        grid.cell_index_to_zone("cell").alias("zone_id"),
        window_start_from_index("hour_no", HOUR).alias("hour_start"),
    )

    filled_df = (
        spine_df.join(hourly_df, ["zone_id", "hour_start"], "left")
        .withColumn("has_events", F.col("demand_count").isNotNull())
        .fillna(0, ["demand_count", "supply_count"])
    )
    multiplier = surge_multiplier(rule=rule).alias("surge_multiplier")
    return filled_df.select(
        "zone_id",
        "hour_start",
        "demand_count",
        "supply_count",
        multiplier,
        "has_events",
    )


def price_by_distinct_users(
    events: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute prices from distinct rider and driver counts, alongside the standard event-based prices."""
    user_id = F.when(is_request(), F.col("rider_id")).when(
        is_ping(), F.col("driver_id")
    )
    user_counts_df = (
        filter_timed_events(events)
        .groupBy(
            floor_time("event_time", rule.window).alias("window_start"),
            "zone_id",
            is_request().alias("asks"),
            is_ping().alias("offers"),
            user_id.alias("person"),
        )
        .agg(F.count("*").alias("events"))
    )
    window_counts_df = user_counts_df.groupBy(*PRICE_KEY).agg(
        F.count(F.when(F.col("asks"), F.col("person"))).alias("rider_count"),
        F.count(F.when(F.col("offers"), F.col("person"))).alias("driver_count"),
        F.sum(F.col("asks").cast("long") * F.col("events")).alias("demand_count"),
        F.sum(F.col("offers").cast("long") * F.col("events")).alias("supply_count"),
    )
    return window_counts_df.select(
        *PRICE_KEY,
        "rider_count",
        "driver_count",
        surge_multiplier("rider_count", "driver_count", rule).alias(
            "people_multiplier"
        ),
        surge_multiplier(rule=rule).alias("surge_multiplier"),
    )


def price_with_neighbours(
    events: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute each grid zone's own price and a pooled price from the counts in its 3x3 neighbourhood."""
    counts_df = count_by_window(events, rule.window).filter(grid.is_grid_code())
    cells_df = counts_df.withColumns({"row": grid.grid_row(), "col": grid.grid_col()})
    # Replicate each cell's counts to its neighbours. Only cells with events of their own are returned.
    exploded_df = cells_df.withColumn("north", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "east", F.explode(F.lit([-1, 0, 1]))
    )
    is_centre = (F.col("north") == 0) & (F.col("east") == 0)
    pooled_df = exploded_df.groupBy(
        "window_start",
        (F.col("row") + F.col("north")).alias("row"),
        (F.col("col") + F.col("east")).alias("col"),
    ).agg(
        F.max(F.when(is_centre, surge_multiplier(rule=rule))).alias("surge_multiplier"),
        F.sum("demand_count").alias("pooled_demand"),
        F.sum("supply_count").alias("pooled_supply"),
    )
    return pooled_df.filter(F.col("surge_multiplier").isNotNull()).select(
        "window_start",
        grid.zone_code("row", "col").alias("zone_id"),
        "surge_multiplier",
        "pooled_demand",
        "pooled_supply",
        surge_multiplier("pooled_demand", "pooled_supply", rule).alias(
            "pooled_multiplier"
        ),
    )


def compute_smoothed_prices(
    events: DataFrame, weight: float = 0.3, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute each zone's multipliers and their exponential moving average with smoothing factor ``weight``.

    Dividing each term by its decay turns the recurrence into a running sum. The divisor would underflow over a
    long history, so the sum restarts in blocks, each seeded with the previous block's final value. A seed decays
    by 150 orders of magnitude over one block, so seeds do not need to be chained across blocks.
    """
    if not 0.0 < weight < 1.0:
        raise ValueError("weight must lie strictly between 0 and 1")
    block_length = int(_SMOOTHING_DECADES / -math.log10(1.0 - weight))
    zone_window = Window.partitionBy("zone_id").orderBy("window_start")
    block_window = Window.partitionBy(
        "zone_id", floor_div("place", block_length)
    ).orderBy("window_start")

    prices_df = price_events(events, rule).select(*PRICE_KEY, "surge_multiplier")
    indexed_df = prices_df.withColumn("place", F.row_number().over(zone_window) - 1)
    block_position = F.col("place") % block_length + 1
    decay = F.pow(F.lit(1.0 - weight), block_position)
    weighted_term = F.col("surge_multiplier") * F.when(
        F.col("place") == 0, 1.0
    ).otherwise(weight)
    blocks_df = indexed_df.withColumn(
        "unseeded", decay * F.sum(weighted_term / decay).over(block_window)
    )

    block_end_value = F.when(block_position == block_length, F.col("unseeded"))
    seed = F.last(block_end_value, True).over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = F.col("unseeded") + decay * F.coalesce(seed, F.lit(0.0))
    return blocks_df.select(*prices_df.columns, smoothed.alias("smoothed"))


def find_capped_windows(
    events: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Return the windows whose raw demand-to-supply ratio exceeds the cap, along with that ratio."""
    ratios_df = count_by_window(events, rule.window).withColumn(
        "demand_ratio", demand_supply_ratio()
    )
    return ratios_df.filter(F.col("demand_ratio") > rule.cap)


def compare_rules(
    events: DataFrame,
    caps: Sequence[float],
    thresholds: Sequence[float],
    rule: PricingRule = STANDARD_RULE,
) -> DataFrame:
    """Backtest every combination of cap and hotspot threshold over the full history in a single pass."""
    candidates = [
        replace(rule, cap=float(cap), hotspot_above=float(threshold))
        for cap in caps
        for threshold in thresholds
    ]
    metrics = F.array(*[_rule_metrics(candidate) for candidate in candidates])
    return (
        count_by_window(events, rule.window)
        .agg(metrics.alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _rule_metrics(rule: PricingRule) -> Column:
    multiplier = surge_multiplier(rule=rule)
    demand = F.col("demand_count")
    is_hotspot = hotspot_flag(multiplier, rule)
    return F.struct(
        F.lit(rule.cap).alias("price_cap"),
        F.lit(rule.hotspot_above).alias("hotspot_threshold"),
        F.count("*").alias("group_count"),
        F.count_if(is_hotspot).alias("hotspot_groups"),
        F.count_if(demand_supply_ratio() > rule.cap).alias("capped_groups"),
        F.coalesce(F.sum(F.when(is_hotspot, demand)), F.lit(0)).alias(
            "hotspot_requests"
        ),
        F.try_divide(F.sum(multiplier * demand), F.sum(demand)).alias(
            "mean_multiplier"
        ),
    )
