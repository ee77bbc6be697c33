"""Price elasticity estimates for each zone's subsequent demand and supply."""

import math
from datetime import timedelta
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.clock import HOUR, window_index, utc_hour
from ridetide.functions.pricing import demand_supply_ratio
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.sources.scratch import materialize

_OUTCOMES = ("demand", "supply")
_CONTROLS = (
    "gap",
    "level",
    "level_squared",
    "gap_by_level",
    "demand_before",
    "supply_before",
)
_VARIABLES = (*_CONTROLS, "price", *_OUTCOMES)

# Sums of squares below this threshold are treated as floating-point noise.
_EPSILON = 1e-6


def estimate_price_elasticities(
    prices: DataFrame,
    horizon: timedelta = timedelta(minutes=15),
    rule: PricingRule = STANDARD_RULE,
    bandwidth: float = 0.3,
) -> DataFrame:
    """Estimate each grid zone's percentage change in demand and supply over ``horizon`` for a 1% higher multiplier.

    Price is a function of the demand/supply ratio, so a regression over all windows would attribute any
    misspecification of the controls to price. This regression kink design instead relies on price having kinks at
    the floor and the cap, where the underlying market is smooth. It selects windows whose log ratio is within
    ``bandwidth`` of either kink, weights them by proximity, and estimates the change in the outcome's slope there.
    It controls for hour of day, traffic level, and the previous hour's demand and supply.

    An estimate is null only if price has no independent variation; use its standard error to judge its
    reliability. The ``city_`` columns pool all zones.
    """
    horizon_windows = max(horizon // rule.window, 1)
    observations = _build_observations(prices, horizon_windows, rule)
    cross_products = _within_hour_cross_products(
        _filter_near_kinks(observations, rule, bandwidth)
    )
    for i, control in enumerate(_CONTROLS):
        cross_products = _partial_out_control(
            cross_products, control, _VARIABLES[i + 1 :]
        )
    kink_stats = materialize(cross_products)

    price_ss, estimates = _sum_of_squares("price"), {}
    for outcome in _OUTCOMES:
        cross_product = F.when(
            price_ss.isNotNull(), _cross_product_col("price", outcome)
        )
        residual_ss = F.greatest(
            _cross_product_col(outcome, outcome) - cross_product**2 / price_ss,
            price_ss * 0,
        )
        # Adjacent windows have overlapping horizons, so only one in ``horizon_windows`` counts as independent.
        variance = (
            horizon_windows
            * residual_ss
            / F.when(F.col("freedom") > 1, F.col("freedom") - 1)
        )
        pooled_variance = F.sum(variance * price_ss) / F.sum(
            F.when(variance.isNotNull(), price_ss)
        )
        estimates[f"{outcome}_elasticity"] = F.sum(cross_product) / F.sum(price_ss)
        estimates[f"{outcome}_std_error"] = F.sqrt(pooled_variance / F.sum(price_ss))

    zones = observations.groupBy("zone_id").agg(
        F.count("*").alias("window_count"),
        F.avg("surge_multiplier").alias("mean_multiplier"),
    )
    per_zone = kink_stats.groupBy("zone_id").agg(
        *[value.alias(name) for name, value in estimates.items()]
    )
    citywide = kink_stats.agg(
        F.struct(*[value.alias(f"city_{name}") for name, value in estimates.items()])
    ).scalar()
    return (
        zones.join(per_zone, "zone_id", "left")
        .withColumn("city", citywide)
        .select("*", "city.*")
        .drop("city")
    )


def _build_observations(
    prices: DataFrame, horizon_windows: int, rule: PricingRule
) -> DataFrame:
    """Return the windows whose horizon is fully covered by the data, with log counts before and after each."""
    indexed = materialize(
        prices.withColumn("window_no", window_index("window_start", rule.window))
    )
    window_spec = Window.partitionBy("zone_id").orderBy("window_no")

    def log_volume(name: str, start: int, end: int) -> Column:
        return F.log1p(
            F.coalesce(
                F.sum(f"{name}_count").over(window_spec.rangeBetween(start, end)),
                F.lit(0),
            )
        )

    lag_cols = {
        f"{name}_before": log_volume(name, -max(HOUR // rule.window, 1), -1)
        for name in _OUTCOMES
    }
    outcome_cols = {name: log_volume(name, 1, horizon_windows) for name in _OUTCOMES}
    observations = indexed.filter(grid.is_grid_code()).withColumns(
        lag_cols | outcome_cols
    )
    return observations.filter(
        F.col("window_no") + horizon_windows <= indexed.agg(F.max("window_no")).scalar()
    )


def _filter_near_kinks(
    observations: DataFrame, rule: PricingRule, bandwidth: float
) -> DataFrame:
    """Keep windows near each ``kink``, adding the log ratio's offset (``gap``) and a triangular kernel ``weight``."""
    gap = F.log(demand_supply_ratio()) - F.col("kink")
    level = (F.log1p("demand_count") + F.log1p("supply_count")) / 2
    with_kinks = observations.withColumn(
        "kink", F.explode(F.lit([math.log(rule.floor), math.log(rule.cap)]))
    )
    return with_kinks.filter(F.abs(gap) < bandwidth).withColumns(
        {
            "weight": 1 - F.abs(gap) / bandwidth,
            "price": F.log("surge_multiplier"),
            "gap": gap,
            "level": level,
            "level_squared": level**2,
            "gap_by_level": gap * level,
        }
    )


def _within_hour_cross_products(observations: DataFrame) -> DataFrame:
    """Sum the weighted cross products of each variable pair per zone and kink, demeaned by hour of day."""
    pairs = {
        f"{left}_x_{right}": (left, right)
        for left, right in combinations_with_replacement(_VARIABLES, 2)
    }
    weight = F.col("weight")
    hourly_sums = observations.groupBy("zone_id", "kink", utc_hour("window_start")).agg(
        F.count("*").alias("windows"),
        F.sum(weight).alias("weight"),
        *[F.sum(weight * F.col(name)).alias(name) for name in _VARIABLES],
        *[
            F.sum(weight * F.col(left) * F.col(right)).alias(name)
            for name, (left, right) in pairs.items()
        ],
    )
    return hourly_sums.groupBy("zone_id", "kink").agg(
        F.sum(F.col("windows") - 1).alias("freedom"),
        *[
            F.sum(F.col(name) - F.col(left) * F.col(right) / weight).alias(name)
            for name, (left, right) in pairs.items()
        ],
    )


def _partial_out_control(
    cross_products: DataFrame, control: str, variables: tuple[str, ...]
) -> DataFrame:
    """Partial ``control`` out of the remaining variables with one step of Gaussian elimination."""
    residual_cols = {
        "freedom": F.col("freedom") - _sum_of_squares(control).isNotNull().cast("int")
    }
    for left, right in combinations_with_replacement(variables, 2):
        explained = (
            _cross_product_col(control, left)
            * _cross_product_col(control, right)
            / _sum_of_squares(control)
        )
        residual_cols[f"{left}_x_{right}"] = _cross_product_col(
            left, right
        ) - F.coalesce(explained, F.lit(0.0))
    return cross_products.withColumns(residual_cols)


def _sum_of_squares(name: str) -> Column:
    return F.when(
        _cross_product_col(name, name) > _EPSILON, _cross_product_col(name, name)
    )


def _cross_product_col(left: str, right: str) -> Column:
    return F.col(f"{left}_x_{right}")
