"""Detection of collusion rings: drivers who go offline together to raise the price, then return once it has risen."""

import math
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.clock import (
    HOUR,
    add_interval,
    window_index,
    window_start_from_index,
)
from ridetide.functions.pricing import is_ping
from ridetide.operators.components import connected_components
from ridetide.operators.ordering import with_previous
from ridetide.operators.pricing import filter_timed_events
from ridetide.rules import DRIVER_EVENT_TYPES, STANDARD_RULE, PricingRule
from ridetide.sources.scratch import materialize


@dataclass(frozen=True)
class RingDetectionConfig:
    """Thresholds for reporting a group of drivers as a ring.

    Attributes:
        shortest: Minimum time between two pings that counts as a ping gap.
        longest: Maximum gap duration. Longer gaps are treated as the end of a shift.
        min_rise: Minimum multiplier increase during a gap for it to count as rewarded.
        together: Gaps that start in the same zone within this interval always count as concurrent.
        min_drivers: Minimum number of drivers with concurrent gaps that counts as a walkout.
        min_repeats: Minimum number of consecutive walkouts by the same drivers.
        false_alarm: Upper bound on the probability of reporting a ring among independent drivers, for any fleet size.
        bystanders: A run's drivers are flagged only once fewer than this many are expected in it by chance.
    """

    shortest: timedelta = timedelta(minutes=10)
    longest: timedelta = timedelta(hours=2)
    min_rise: float = 0.5
    together: timedelta = timedelta(minutes=5)
    min_drivers: int = 3
    min_repeats: int = 3
    false_alarm: float = 0.01
    bystanders: float = 0.01


def find_rings(
    events: DataFrame,
    prices: DataFrame,
    config: RingDetectionConfig = RingDetectionConfig(),
    rule: PricingRule = STANDARD_RULE,
) -> DataFrame:
    """Return gap statistics for every driver with a ping gap, with ``ring_id`` set for ring members.

    ``rewarded_count`` counts gaps during which the price rose, and ``joint_count`` counts the rewarded gaps that
    started concurrently with other drivers' gaps. In a large fleet, even whole runs of concurrent gaps are shared by
    chance, so a run counts only if far more drivers share it than the gap rates at its times and locations explain.
    Drivers are grouped directly by run, which avoids generating driver pairs. ``ring_id`` is the lowest driver ID in
    the ring. A detected ring is a lead for investigation, not proof.
    """
    activity = materialize(_get_driver_activity(events))
    gaps = materialize(
        _with_price_rise(_find_ping_gaps(activity, config), prices, rule)
    )
    is_rewarded = F.col("price_rise") >= config.min_rise
    concurrent_gaps = materialize(
        _find_concurrent_gaps(gaps.filter(is_rewarded), config)
    )
    members = _assign_ring_ids(
        _link_improbable_runs(
            concurrent_gaps,
            _aggregate_walkouts(concurrent_gaps, activity, config),
            config,
        )
    )

    gap_stats = gaps.groupBy("driver_id").agg(
        F.count("*").alias("silence_count"),
        F.avg("price_rise").alias("mean_price_rise"),
        F.count_if(is_rewarded).alias("rewarded_count"),
    )
    concurrent_counts = concurrent_gaps.groupBy("driver_id").agg(
        F.count("*").alias("joint_count")
    )
    members_with_size = members.join(
        members.groupBy("ring_id").agg(F.count("*").alias("ring_size")), "ring_id"
    )
    return (
        gap_stats.join(concurrent_counts, "driver_id", "left")
        .join(members_with_size, "driver_id", "left")
        .fillna(0)
    )


def _get_driver_activity(events: DataFrame) -> DataFrame:
    """Return one row per driver and event time, with the grid cell and whether all its events were pings."""
    driver_events = filter_timed_events(events).filter(
        F.col("driver_id").isNotNull() & F.col("event_type").isin(*DRIVER_EVENT_TYPES)
    )
    return driver_events.groupBy("driver_id", "event_time").agg(
        F.bool_and(is_ping()).alias("idle"),
        F.min(grid.zone_to_cell_index()).alias("cell"),
    )


def _find_ping_gaps(activity: DataFrame, config: RingDetectionConfig) -> DataFrame:
    """Find gaps between a driver's consecutive pings that start on the grid and have no ride in between."""
    lagged = with_previous(
        activity, ["driver_id"], ["event_time"], ["event_time", "idle", "cell"]
    )
    gaps = lagged.filter(F.col("idle") & F.col("previous.idle")).select(
        "driver_id",
        "previous.cell",
        F.col("previous.event_time").alias("left_at"),
        F.col("event_time").alias("back_at"),
    )
    in_range = F.col("back_at").between(
        add_interval("left_at", config.shortest),
        add_interval("left_at", config.longest),
    )
    return gaps.filter(in_range & F.col("cell").isNotNull())


def _with_price_rise(
    gaps: DataFrame, prices: DataFrame, rule: PricingRule
) -> DataFrame:
    """Add ``price_rise``: the multiplier of the zone's last completed window at gap end, minus that at gap start."""
    multipliers = prices.select(
        grid.zone_to_cell_index(),
        window_index("window_end", rule.window),
        "surge_multiplier",
    )
    priced = gaps
    for time_col in ("left_at", "back_at"):
        keyed = priced.withColumn("window_no", window_index(time_col, rule.window))
        priced = keyed.join(
            multipliers.toDF("cell", "window_no", f"price_{time_col}"),
            ["cell", "window_no"],
            "left",
        )
    priced = priced.fillna(rule.floor, ["price_left_at", "price_back_at"])
    return priced.select(
        *gaps.columns,
        (F.col("price_back_at") - F.col("price_left_at")).alias("price_rise"),
    )


def _find_concurrent_gaps(
    rewarded_gaps: DataFrame, config: RingDetectionConfig
) -> DataFrame:
    """Find gaps that at least ``min_drivers`` drivers started in the same zone and pair of adjacent time slots."""
    slotted = rewarded_gaps.select(
        "driver_id", "cell", window_index("left_at", config.together).alias("slot")
    )
    slot_pairs = slotted.withColumn(
        "pair", F.explode(F.array(F.col("slot") - 1, "slot"))
    )
    driver_counts = slot_pairs.groupBy("cell", "pair").agg(
        F.count_distinct("driver_id").alias("drivers")
    )
    walkouts = driver_counts.filter(F.col("drivers") >= config.min_drivers)
    walkout_slots = walkouts.select(
        "cell", F.explode(F.array("pair", F.col("pair") + 1)).alias("slot")
    )
    return slotted.join(walkout_slots, ["cell", "slot"], "left_semi")


def _aggregate_walkouts(
    concurrent_gaps: DataFrame, activity: DataFrame, config: RingDetectionConfig
) -> DataFrame:
    """Count drivers going offline per zone and slot pair, with their ``rate`` among those active there over two hours."""
    slot_pairs = concurrent_gaps.withColumn(
        "pair", F.explode(F.array(F.col("slot") - 1, "slot"))
    )
    offline_counts = slot_pairs.groupBy("cell", "pair").agg(
        F.count_distinct("driver_id").alias("leavers")
    )
    hour = window_index("event_time", HOUR)
    driver_hours = activity.select(
        "driver_id", "cell", F.explode(F.array(hour - 1, hour)).alias("hour")
    )
    active_counts = driver_hours.groupBy("cell", "hour").agg(
        F.count_distinct("driver_id").alias("present")
    )
    with_hour = offline_counts.withColumn(
        "hour", window_index(window_start_from_index("pair", config.together), HOUR)
    )
    joined = with_hour.join(active_counts, ["cell", "hour"])
    return materialize(
        joined.select(
            "cell",
            "pair",
            "leavers",
            (F.col("leavers") / F.col("present")).alias("rate"),
        )
    )


def _link_improbable_runs(
    concurrent_gaps: DataFrame, walkouts: DataFrame, config: RingDetectionConfig
) -> DataFrame:
    """Build edges from each driver ``a`` to the lowest driver ID ``b`` in each significant run of consecutive walkouts.

    Runs are extended one walkout at a time until they are significant or too few drivers share them. Assuming
    independence, each driver in the first walkout joins a later one at that walkout's rate, so the probability that
    ``m`` others share a driver's run is at most ``expected ** m / m!``. The significance threshold is corrected for
    the number of runs tested, which doubles at each step because a slot belongs to two pairs.
    """
    window_spec = Window.partitionBy("driver_id").orderBy("slot", "cell")
    numbered = concurrent_gaps.withColumn("step", F.row_number().over(window_spec))
    slot_pairs = numbered.withColumn(
        "pair", F.explode(F.array(F.col("slot") - 1, "slot"))
    )
    steps = materialize(slot_pairs.join(walkouts, ["cell", "pair"]))
    runs = numbered.select(
        "driver_id",
        "step",
        F.lit(0).alias("run"),
        F.lit(None).cast("double").alias("expected"),
    )
    num_starts = max(concurrent_gaps.count(), 1)

    peer_count = F.col("drivers") - 1
    log_prob = (
        peer_count * (1 + F.log(F.col("expected") / peer_count))
        - F.log(2 * math.pi * peer_count) / 2
    )
    edges = concurrent_gaps.select(
        F.col("driver_id").alias("a"), F.col("driver_id").alias("b")
    ).limit(0)
    for length in count(1):
        expected = F.coalesce(F.col("expected") * F.col("rate"), "leavers").alias(
            "expected"
        )
        extended_runs = runs.join(steps, ["driver_id", "step"])
        runs = extended_runs.select(
            "driver_id",
            "step",
            F.xxhash64("run", "cell", "pair").alias("run"),
            expected,
        )
        shared_runs = materialize(runs.join(_find_shared_runs(runs, config), "run"))

        is_significant = (
            log_prob < _log_significance_threshold(length, num_starts, config)
        ) & (F.col("expected") < config.bystanders)
        edges = edges.union(
            shared_runs.filter(is_significant).select("driver_id", "first")
        )
        runs = shared_runs.filter(~is_significant).withColumn("step", F.col("step") + 1)
        if runs.isEmpty():
            return edges


def _find_shared_runs(runs: DataFrame, config: RingDetectionConfig) -> DataFrame:
    """Return ``(run, drivers, first)`` for runs shared by at least ``min_drivers`` drivers.

    Runs with the same drivers ending at the same gaps extend identically, so they are deduplicated; otherwise their
    number could double with every walkout. The least likely run is kept because it reaches significance first.
    """
    run_stats = runs.groupBy("run").agg(
        F.count_distinct("driver_id").alias("drivers"),
        F.min("driver_id").alias("first"),
        F.min("expected").alias("expected"),
        F.bit_xor(F.xxhash64("driver_id", "step")).alias("silences"),
    )
    equivalent_runs = run_stats.filter(F.col("drivers") >= config.min_drivers).groupBy(
        "drivers", "first", "silences"
    )
    return equivalent_runs.agg(
        F.min_by("run", F.struct("expected", "run")).alias("run")
    ).drop("silences")


def _log_significance_threshold(
    length: int, num_starts: int, config: RingDetectionConfig
) -> float:
    """Return the log probability below which a run of this length is statistically significant.

    The first four eligible lengths each get 1/4 of the ``false_alarm`` budget, and later ones 1/9, 1/16 and so on.
    These sum to under 1.4, but the bound holds because ``num_starts`` counts each run for two or more drivers.
    """
    if length < config.min_repeats:
        return -math.inf
    budget_share = 1 / max(length - config.min_repeats - 1, 2) ** 2
    return math.log(config.false_alarm * budget_share / num_starts) - length * math.log(
        2
    )


def _assign_ring_ids(edges: DataFrame) -> DataFrame:
    """Set each linked driver's ``ring_id`` to the lowest driver ID in its connected component."""
    members = connected_components(edges)
    ring_ids = members.groupBy("component").agg(F.min("node").alias("ring_id"))
    return members.join(ring_ids, "component").select(
        F.col("node").alias("driver_id"), "ring_id"
    )
