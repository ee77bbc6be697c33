"""Approximate metrics from fixed-size sketches, for cases where an exact result would shuffle every row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions.clock import seconds_between, utc_date
from ridetide.functions.pricing import is_ping, is_request
from ridetide.operators.pricing import filter_timed_events
from ridetide.operators.topic_health import arrival_hour
from ridetide.schemas import PRICE_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)


def estimate_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimate distinct requesting riders and pinging drivers per UTC date and zone, with an exact event count."""
    return (
        filter_timed_events(events)
        .groupBy(utc_date("event_time").alias("event_date"), "zone_id")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(
                _id_sketch(F.when(is_request(), F.col("rider_id")))
            ).alias("rider_estimate"),
            F.hll_sketch_estimate(
                _id_sketch(F.when(is_ping(), F.col("driver_id")))
            ).alias("driver_estimate"),
        )
    )


def build_daily_rider_sketches(events: DataFrame) -> DataFrame:
    """Count requests and build a mergeable sketch of rider IDs (at most 16 KB) per zone and UTC date."""
    requests = filter_timed_events(events).filter(
        is_request() & F.col("rider_id").isNotNull()
    )
    return requests.groupBy("zone_id", utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("requests"), _id_sketch(F.col("rider_id")).alias("riders")
    )


def estimate_rolling_weekly_riders(daily_sketches: DataFrame) -> DataFrame:
    """Compute rolling seven-day requests and estimated distinct riders from ``build_daily_rider_sketches`` output."""
    week_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "zone_id",
        "event_date",
        F.sum("requests").over(week_window).alias("week_requests"),
        F.hll_sketch_estimate(F.hll_union_agg("riders").over(week_window)).alias(
            "week_riders"
        ),
    )


def estimate_delay_quantiles(decoded: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival, in seconds, per arrival hour."""
    delay = seconds_between("event_time", "arrived_at")
    hourly = (
        filter_timed_events(decoded)
        .groupBy(arrival_hour())
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(delay > 300).alias("over_five_minutes"),
            _approx_quantiles(delay),
        )
    )
    return _expand_quantile_columns(hourly, "seconds")


def estimate_multiplier_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of the final multiplier across each zone's logged windows."""
    final = log.groupBy(*PRICE_KEY).agg(
        F.max_by("surge_multiplier", "batch_id").alias("multiplier")
    )
    zones = final.groupBy("zone_id").agg(
        F.count("*").alias("window_count"), _approx_quantiles(F.col("multiplier"))
    )
    return _expand_quantile_columns(zones, "multiplier")


def find_heavy_hitter_drivers(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the drivers who sent at least ``min_share`` of all pings.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives. A second scan
    counts each candidate and groups all other drivers together, so the shuffle does not grow with fleet size.
    """
    pings = events.filter(is_ping() & F.col("driver_id").isNotNull()).select(
        "driver_id"
    )
    # A single task merges the per-partition sketches, so cap their number by cluster size rather than data size.
    coalesced = pings.coalesce(4 * events.sparkSession.sparkContext.defaultParallelism)
    candidates = coalesced.freqItems(["driver_id"], min_share / 2).first()[0]
    candidate_id = F.when(
        F.col("driver_id").isin(candidates), F.col("driver_id")
    ).alias("driver_id")
    counts = pings.groupBy(candidate_id).agg(F.count("*").alias("ping_estimate"))
    totals = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("suspects"),
        F.sum("ping_estimate").alias("total_pings"),
    ).select(F.inline("suspects"), "total_pings")
    return totals.filter(
        F.col("driver_id").isNotNull()
        & (F.col("ping_estimate") / F.col("total_pings") >= min_share)
    )


def _id_sketch(user_id: Column) -> Column:
    # Hash the ID first: the sketch ignores empty strings, which are valid IDs here.
    return F.hll_sketch_agg(
        F.when(user_id.isNotNull(), F.xxhash64(user_id)), HLL_LG_CONFIG_K
    )


def _approx_quantiles(value: Column) -> Column:
    return F.percentile_approx(
        value, [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    ).alias("quantiles")


def _expand_quantile_columns(df: DataFrame, unit: str) -> DataFrame:
    quantile_cols = {
        f"p{pct}_{unit}": F.col("quantiles")[index]
        for index, pct in enumerate(PERCENTILES)
    }
    return df.withColumns(quantile_cols).drop("quantiles")
