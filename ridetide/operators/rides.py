"""Rider and driver analytics: quotes, acceptances, trips, driver utilisation and rider retries.

The stages of a ride share no ID, so they are matched by user and time. Matching uses time-ordered scans rather
than self-joins, so the cost per row stays constant even for a hot key such as a kiosk with millions of requests.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions.clock import (
    floor_time,
    micros,
    micros_between,
    add_interval,
    window_index,
    utc_date,
)
from ridetide.functions.pricing import demand_count, is_request, surge_tier
from ridetide.operators.joins import broadcast_if_small, join_null_safe
from ridetide.operators.ordering import with_last_non_null, with_previous
from ridetide.operators.pricing import filter_timed_events
from ridetide.rules import (
    ACCEPTED,
    COMPLETED,
    DRIVER_EVENT_TYPES,
    PING,
    REQUEST,
    STANDARD_RULE,
    STARTED,
    PricingRule,
)
from ridetide.schemas import MESSAGE_KEY, PRICE_KEY
from ridetide.sources.scratch import materialize

MAX_PING_GAP = timedelta(minutes=5)
MAX_WAIT = timedelta(minutes=10)
MAX_TRIP_DURATION = timedelta(hours=3)
RETRY_GAP = timedelta(minutes=2)


def quote_requests(
    events: DataFrame, prices: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Quote each request at its zone's price in the previous window, or the floor if that window had no events."""
    requests_df = (
        filter_timed_events(events)
        .filter(is_request())
        .select("request_id", "rider_id", "zone_id", "event_time")
    )
    keyed_df = requests_df.withColumn(
        "window_end", floor_time("event_time", rule.window)
    )
    quotes_df = broadcast_if_small(
        prices.select("zone_id", "window_end", "surge_multiplier")
    )
    return join_null_safe(
        keyed_df, quotes_df, ["zone_id", "window_end"], "left"
    ).select(
        *requests_df.columns,
        F.coalesce("surge_multiplier", F.lit(rule.floor)).alias("quoted_multiplier"),
        F.col("surge_multiplier").isNotNull().alias("has_price"),
    )


def compute_acceptance_by_tier(
    events: DataFrame,
    prices: DataFrame,
    max_wait: timedelta = MAX_WAIT,
    rule: PricingRule = STANDARD_RULE,
) -> DataFrame:
    """Compute acceptance rate and mean wait by zone and tier, matching requests to their rider's next acceptance."""
    valid_df = filter_timed_events(events).filter(
        F.col("rider_id").isNotNull() & F.col("event_type").isin(REQUEST, ACCEPTED)
    )
    counts_df = valid_df.groupBy("rider_id", "event_time", "zone_id").agg(
        F.count("*").alias("events"), demand_count()
    )
    acceptance_time = F.when(
        F.col("events") > F.col("demand_count"), F.col("event_time")
    )
    # Sort by descending time, with acceptances ahead of requests that have the same timestamp.
    reverse_order = [-F.unix_micros("event_time"), acceptance_time.isNull(), "zone_id"]
    backfilled_df = with_last_non_null(
        counts_df, ["rider_id"], reverse_order, {"accepted_next": acceptance_time}
    )
    requests_df = backfilled_df.filter("demand_count > 0").withColumn(
        "accepted_at", F.coalesce(acceptance_time, "accepted_next")
    )

    accepted_count = F.when(
        F.col("accepted_at") <= add_interval("event_time", max_wait),
        F.col("demand_count"),
    )
    windows_df = requests_df.groupBy(
        floor_time("event_time", rule.window).alias("window_start"), "zone_id"
    ).agg(
        F.sum("demand_count").alias("requests"),
        F.coalesce(F.sum(accepted_count), F.lit(0)).alias("accepted"),
        F.sum(accepted_count * micros_between("event_time", "accepted_at")).alias(
            "waited"
        ),
    )
    tiers_df = prices.select(*PRICE_KEY, surge_tier(rule=rule).alias("tier"))
    return (
        join_null_safe(windows_df, tiers_df, PRICE_KEY)
        .groupBy("zone_id", "tier")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("accepted").alias("accepted_count"),
            (F.sum("accepted") / F.sum("requests")).alias("acceptance_rate"),
            (F.try_divide(F.sum("waited"), F.sum("accepted")) / 1e6).alias(
                "mean_wait_seconds"
            ),
        )
    )


def match_acceptances(
    messages: DataFrame,
    max_wait: timedelta = MAX_WAIT,
    request_cols: Sequence[str] = (),
) -> DataFrame:
    """Match each acceptance in the decoded messages to its rider's latest request at most ``max_wait`` earlier.

    Return the acceptances with an added ``request`` column: a struct of the request's ``event_time`` and
    ``request_cols``, or null if no request matches.
    """
    candidates_df = filter_timed_events(messages).filter(is_match_candidate())
    order_by = ["event_time", ~is_request(), *MESSAGE_KEY]
    request_exprs = {
        "request": F.when(is_request(), F.struct("event_time", *request_cols))
    }
    acceptances_df = with_last_non_null(
        candidates_df, ["rider_id"], order_by, request_exprs
    ).filter(~is_request())
    is_within_max_wait = F.col("event_time") <= add_interval(
        "request.event_time", max_wait
    )
    return acceptances_df.withColumn(
        "request", F.when(is_within_max_wait, F.col("request"))
    )


def is_match_candidate() -> Column:
    """Return whether an event is an acceptance or a request with a non-null rider ID."""
    return (is_request() & F.col("rider_id").isNotNull()) | (
        F.col("event_type") == ACCEPTED
    )


def assemble_trips(
    events: DataFrame, max_duration: timedelta = MAX_TRIP_DURATION
) -> DataFrame:
    """Build one trip per acceptance, with the rider-driver pair's first start and completion before the cutoff.

    The cutoff is the pair's next acceptance or ``max_duration`` after this one, whichever comes first.
    """
    pair_keys = ["rider_id", "driver_id"]
    event_time = F.col("event_time")
    stages = {"accepted_at": ACCEPTED, "started_at": STARTED, "completed_at": COMPLETED}
    valid_df = events.filter(F.col("event_type").isin(*stages.values())).dropna(
        subset=[*pair_keys, "event_time"]
    )
    pivoted_df = valid_df.groupBy(*pair_keys, event_time).agg(
        *[
            F.max(F.when(F.col("event_type") == stage, event_time)).alias(name)
            for name, stage in stages.items()
        ]
    )
    next_stage_exprs = {f"next_{name}": F.col(name) for name in stages}
    backfilled_df = with_last_non_null(
        pivoted_df, pair_keys, [-F.unix_micros(event_time)], next_stage_exprs
    )

    cutoff = F.least("next_accepted_at", add_interval(event_time, max_duration))
    stage_times = {
        name: F.coalesce(name, f"next_{name}")
        for name in ("started_at", "completed_at")
    }
    trips_df = backfilled_df.filter(F.col("accepted_at").isNotNull()).select(
        *pair_keys,
        "accepted_at",
        *[F.when(ts < cutoff, ts).alias(name) for name, ts in stage_times.items()],
    )
    status = (
        F.when(F.col("completed_at").isNotNull(), "completed")
        .when(F.col("started_at").isNotNull(), "started")
        .otherwise("accepted")
    )
    return trips_df.withColumn("trip_status", status)


def compute_driver_utilisation(events: DataFrame) -> DataFrame:
    """Compute the seconds drivers spent waiting, en route to a pickup and on a trip, per UTC date and zone.

    Each driver event starts an activity that lasts until the next event and is attributed to its starting date and
    zone. Waits over ``MAX_PING_GAP`` and ride stages over ``MAX_TRIP_DURATION`` are excluded as offline time.
    """
    activities = {
        "waiting_seconds": ((PING, COMPLETED), MAX_PING_GAP),
        "fetching_seconds": ((ACCEPTED,), MAX_TRIP_DURATION),
        "carrying_seconds": ((STARTED,), MAX_TRIP_DURATION),
    }
    event_cols = ["event_time", "event_type", "zone_id"]
    valid_df = filter_timed_events(events).filter(
        F.col("driver_id").isNotNull() & F.col("event_type").isin(*DRIVER_EVENT_TYPES)
    )
    lagged_df = with_previous(
        valid_df.select("driver_id", *event_cols).distinct(),
        ["driver_id"],
        event_cols,
        event_cols,
    )
    intervals_df = filter_timed_events(
        lagged_df.select(
            "previous.*",
            micros_between("previous.event_time", "event_time").alias("lasted"),
        )
    )

    def sum_activity_seconds(
        start_event_types: Sequence[str], max_duration: timedelta
    ) -> Column:
        is_included = F.col("event_type").isin(*start_event_types) & (
            F.col("lasted") <= micros(max_duration)
        )
        return F.sum(F.when(is_included, F.col("lasted")).otherwise(0.0)) / 1e6

    totals_df = intervals_df.groupBy(
        utc_date("event_time").alias("event_date"), "zone_id"
    ).agg(
        *[
            sum_activity_seconds(*activity).alias(name)
            for name, activity in activities.items()
        ]
    )
    busy_seconds = F.col("fetching_seconds") + F.col("carrying_seconds")
    return totals_df.withColumn(
        "busy_share",
        F.try_divide(busy_seconds, busy_seconds + F.col("waiting_seconds")),
    )


def detect_retry_bursts(
    events: DataFrame, max_gap: timedelta = RETRY_GAP, min_requests: int = 3
) -> DataFrame:
    """Sessionize each rider's distinct request times into bursts with at most ``max_gap`` between requests.

    A burst cannot be split within a slot of length ``max_gap``, so each slot is reduced to its first and last
    timestamp, and only those aggregates are range-sorted. Requests are then joined to bursts by rider and slot.
    """
    valid_df = filter_timed_events(events).filter(
        is_request() & F.col("rider_id").isNotNull()
    )
    requests_df = valid_df.withColumn("slot", window_index("event_time", max_gap))
    slot_stats_df = requests_df.groupBy("rider_id", "slot").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count_distinct("event_time").alias("times"),
    )
    lagged_df = with_previous(
        materialize(slot_stats_df), ["rider_id"], ["slot"], ["last"]
    )
    is_burst_start = F.coalesce(
        F.col("first") > add_interval("previous.last", max_gap), F.lit(True)
    )
    flagged_df = materialize(
        lagged_df.withColumn("opened", F.when(is_burst_start, F.col("first"))).drop(
            "previous"
        )
    )
    slots_df = with_last_non_null(
        flagged_df, ["rider_id"], ["slot"], {"opened_before": F.col("opened")}
    )
    slots_df = materialize(
        slots_df.withColumn("burst_start", F.coalesce("opened", "opened_before"))
    )

    burst_keys = ["rider_id", "burst_start"]
    bursts_df = slots_df.groupBy(*burst_keys).agg(
        F.max("last").alias("burst_end"), F.sum("times").alias("request_count")
    )
    burst_requests_df = requests_df.join(slots_df, ["rider_id", "slot"])
    zone_counts_df = burst_requests_df.groupBy(*burst_keys).agg(
        F.count_distinct("zone_id").alias("zone_count")
    )
    return bursts_df.filter(F.col("request_count") >= min_requests).join(
        zone_counts_df, burst_keys
    )
