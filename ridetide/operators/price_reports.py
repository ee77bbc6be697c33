"""Reports on the prices table: surge levels, locations, durations, and subsequent demand and supply.

The input has one row per zone and window, so each zone's row count is bounded (about 105,000 a year)
regardless of event volume. Window functions partitioned by zone are therefore safe from skew here.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetide.functions.clock import (
    HOUR,
    floor_time,
    window_index,
    utc_date,
    utc_hour,
    utc_weekday,
)
from ridetide.functions.pricing import demand_supply_sums, surge_tier
from ridetide.rules import (
    STANDARD_RULE,
    TIER_ACTIVE,
    TIER_ELEVATED,
    TIER_NORMAL,
    PricingRule,
)
from ridetide.schemas import PRICE_KEY

NO_EVENTS_TIER = "idle"


def zone_window_spec(rule: PricingRule = STANDARD_RULE) -> WindowSpec:
    """Return a per-zone window spec ordered by window index, so range frames measure elapsed time windows."""
    return Window.partitionBy("zone_id").orderBy(
        window_index("window_start", rule.window)
    )


def build_daily_report(
    prices: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Aggregate volume, windows per tier, and peak and demand-weighted mean multiplier by UTC date and zone."""
    tier = surge_tier(rule=rule)
    multiplier = F.col("surge_multiplier")
    return prices.groupBy(utc_date("window_start").alias("event_date"), "zone_id").agg(
        *demand_supply_sums(),
        F.count_if(tier == TIER_NORMAL).alias("normal_windows"),
        F.count_if(tier == TIER_ELEVATED).alias("elevated_windows"),
        F.count_if(tier == TIER_ACTIVE).alias("active_windows"),
        F.count_if("is_hotspot").alias("hotspot_windows"),
        F.max(multiplier).alias("peak_multiplier"),
        F.min(F.struct(-multiplier, "window_start"))["window_start"].alias(
            "peak_window_start"
        ),
        F.try_divide(
            F.sum(multiplier * F.col("demand_count")), F.sum("demand_count")
        ).alias("mean_multiplier"),
    )


def rank_zones_by_shortage(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's ``top_n`` zones by shortfall, the sum of each window's requests in excess of pings."""
    shortfall = F.greatest(F.col("demand_count") - F.col("supply_count"), F.lit(0))
    hourly_df = prices.groupBy(
        floor_time("window_start", HOUR).alias("hour_start"), "zone_id"
    ).agg(
        F.sum(shortfall).alias("shortfall"),
        F.max("surge_multiplier").alias("peak_multiplier"),
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("shortfall"), F.desc("peak_multiplier"), F.asc_nulls_last("zone_id")
    )
    ranked_df = hourly_df.filter(F.col("shortfall") > 0).withColumn(
        "rank_no", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank_no") <= top_n).select(
        "hour_start", "rank_no", "zone_id", "shortfall", "peak_multiplier"
    )


def build_weekly_heatmap(prices: DataFrame) -> DataFrame:
    """Aggregate volume, hotspot frequency and mean multiplier by zone, UTC weekday and hour."""
    return prices.groupBy(
        "zone_id",
        utc_weekday("window_start").alias("weekday_no"),
        utc_hour("window_start").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("window_count"),
        *demand_supply_sums(),
        F.avg(F.col("is_hotspot").cast("int")).alias("hotspot_share"),
        F.avg("surge_multiplier").alias("mean_multiplier"),
    )


def find_hotspot_episodes(
    prices: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Group each zone's consecutive hotspot windows into episodes."""
    # Gaps and islands: window index minus row number is constant across consecutive windows.
    episode_id = window_index("window_start", rule.window) - F.row_number().over(
        zone_window_spec(rule)
    )
    return (
        prices.filter("is_hotspot")
        .withColumn("run", episode_id)
        .groupBy("zone_id", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("window_count"),
            *demand_supply_sums(),
            F.max("surge_multiplier").alias("peak_multiplier"),
        )
        .drop("run")
    )


def count_tier_transitions(
    prices: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Count each zone's tier transitions between consecutive windows, including into windows with no events."""
    tiers_df = prices.withColumn("from_tier", surge_tier(rule=rule))
    zone_window = zone_window_spec(rule)
    is_adjacent = F.lead("window_start").over(zone_window) == F.col("window_end")
    transitions_df = tiers_df.withColumn(
        "to_tier",
        F.when(is_adjacent, F.lead("from_tier").over(zone_window)).otherwise(
            NO_EVENTS_TIER
        ),
    )
    counts_df = transitions_df.groupBy("zone_id", "from_tier", "to_tier").agg(
        F.count("*").alias("transition_count")
    )
    from_tier_total = F.sum("transition_count").over(
        Window.partitionBy("zone_id", "from_tier")
    )
    return counts_df.withColumn("share", F.col("transition_count") / from_tier_total)


def detect_demand_spikes(
    prices: DataFrame,
    min_demand: int = 5,
    factor: int = 3,
    rule: PricingRule = STANDARD_RULE,
) -> DataFrame:
    """Return windows whose demand exceeds ``factor`` times the prior hour's mean. Missing windows count as 0."""
    windows_per_hour = max(HOUR // rule.window, 1)
    prior_demand = F.sum("demand_count").over(
        zone_window_spec(rule).rangeBetween(-windows_per_hour, -1)
    )
    demand = F.col("demand_count")
    demand_df = prices.filter(demand > 0).select(
        *PRICE_KEY,
        demand,
        F.coalesce(prior_demand, F.lit(0)).alias("prior_hour_demand"),
    )
    return demand_df.filter(
        (demand >= min_demand)
        & (demand * windows_per_hour > factor * F.col("prior_hour_demand"))
    )


def compute_response_by_tier(
    prices: DataFrame, max_lag: int = 6, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute mean demand and supply in the same zone 0 to ``max_lag`` windows after a window of each tier."""
    indexed_df = prices.withColumn(
        "window_no", window_index("window_start", rule.window)
    )
    zone_window = Window.partitionBy("zone_id").orderBy("window_no")
    lag_structs = [
        F.struct(
            F.lit(lag).alias("lag_windows"),
            F.sum("demand_count")
            .over(zone_window.rangeBetween(lag, lag))
            .alias("demand"),
            F.sum("supply_count")
            .over(zone_window.rangeBetween(lag, lag))
            .alias("supply"),
        )
        for lag in range(max_lag + 1)
    ]
    responses_df = indexed_df.select(
        surge_tier(rule=rule).alias("tier"), F.array(*lag_structs).alias("later")
    )
    return (
        responses_df.select("tier", F.inline("later"))
        .fillna(0, ["demand", "supply"])
        .groupBy("tier", "lag_windows")
        .agg(
            F.count("*").alias("group_count"),
            F.avg("demand").alias("mean_demand"),
            F.avg("supply").alias("mean_supply"),
        )
    )
