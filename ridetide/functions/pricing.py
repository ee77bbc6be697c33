"""Column expressions for demand and supply counts, surge multipliers, hotspot flags and surge tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column
from ridetide.rules import (
    PING,
    REQUEST,
    STANDARD_RULE,
    TIER_ACTIVE,
    TIER_ELEVATED,
    TIER_NORMAL,
    PricingRule,
)


def is_request(event_type: ColumnOrName = "event_type") -> Column:
    """Check whether the event is a ride request (demand). Requires an exact match; null returns false."""
    return as_column(event_type).eqNullSafe(REQUEST)


def is_ping(event_type: ColumnOrName = "event_type") -> Column:
    """Check whether the event is an availability ping (supply). Requires an exact match; null returns false."""
    return as_column(event_type).eqNullSafe(PING)


def demand_count() -> Column:
    """Return an aggregate expression that counts ride requests."""
    return F.count_if(is_request()).alias("demand_count")


def supply_count() -> Column:
    """Return an aggregate expression that counts availability pings, not distinct drivers."""
    return F.count_if(is_ping()).alias("supply_count")


def demand_supply_sums() -> list[Column]:
    """Return aggregate expressions that roll up demand and supply counts to a coarser granularity."""
    return [F.sum(name).alias(name) for name in ("demand_count", "supply_count")]


def demand_supply_ratio(
    demand: ColumnOrName = "demand_count", supply: ColumnOrName = "supply_count"
) -> Column:
    """Return requests per ping. Zero supply is treated as one to avoid division by zero."""
    return as_column(demand) / F.greatest(as_column(supply), F.lit(1))


def surge_multiplier(
    demand: ColumnOrName = "demand_count",
    supply: ColumnOrName = "supply_count",
    rule: PricingRule = STANDARD_RULE,
) -> Column:
    """Return the demand/supply ratio clamped between the rule's floor and cap, without rounding."""
    return F.greatest(
        F.least(demand_supply_ratio(demand, supply), F.lit(rule.cap)), F.lit(rule.floor)
    )


def hotspot_flag(
    multiplier: ColumnOrName = "surge_multiplier", rule: PricingRule = STANDARD_RULE
) -> Column:
    """Check whether the multiplier is strictly above the hotspot threshold."""
    return as_column(multiplier) > rule.hotspot_above


def surge_tier(
    multiplier: ColumnOrName = "surge_multiplier", rule: PricingRule = STANDARD_RULE
) -> Column:
    """Map a multiplier to its display tier. Under the standard rule, exactly 2.0 is active but not a hotspot."""
    multiplier = as_column(multiplier)
    return (
        F.when(multiplier >= rule.active_from, TIER_ACTIVE)
        .when(multiplier > rule.elevated_above, TIER_ELEVATED)
        .otherwise(TIER_NORMAL)
    )
