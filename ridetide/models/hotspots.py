"""Hotspot prediction per zone, one window ahead."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.clock import DAY, HOUR, MINUTE, window_index
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE_KEY
from ridetide.sources.scratch import materialize

LOOKBACKS = (5 * MINUTE, 15 * MINUTE, HOUR, DAY, 7 * DAY)


def forecast_hotspots(
    prices: DataFrame, cut_off: datetime, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Return the next window's hotspot probability and actual label per grid zone and window from ``cut_off``.

    The model is a logistic regression on the zone's demand, supply and hotspots over several lookbacks, and
    the time of day. To avoid leakage, it is trained only on windows whose next window had ended by ``cut_off``,
    and no feature uses data past the end of its own window.
    """
    examples = materialize(_build_examples(prices.filter(grid.is_grid_code()), rule))
    log_odds = _fit_log_odds(
        examples.filter(F.col("window_start") <= cut_off - 2 * rule.window)
    )
    return examples.filter(F.col("window_start") >= cut_off).select(
        *PRICE_KEY,
        "next_is_hotspot",
        (1 / (1 + F.exp(-log_odds))).alias("hotspot_probability")
    )


def _build_examples(prices: DataFrame, rule: PricingRule) -> DataFrame:
    indexed = prices.withColumns(
        {
            "window_no": window_index("window_start", rule.window),
            "hotspots": F.col("is_hotspot").cast("long"),
        }
    )
    window_spec = Window.partitionBy("zone_id").orderBy("window_no")

    def running_total(name: str, lag: int) -> Column:
        return F.coalesce(
            F.sum(name).over(window_spec.rangeBetween(Window.unboundedPreceding, -lag)),
            F.lit(0),
        )

    # A difference of running totals costs the same for any lookback, unlike a sliding frame.
    features = [
        F.log1p(
            running_total(name, 0)
            - running_total(name, math.ceil(lookback / rule.window))
        )
        for name in ("demand_count", "supply_count", "hotspots")
        for lookback in LOOKBACKS
    ]
    day_angle = F.col("window_no") * (2 * math.pi * (rule.window / DAY))
    features += [
        trig_fn(day_angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    ]
    next_is_hotspot = (
        F.max("is_hotspot").over(window_spec.rangeBetween(1, 1)).eqNullSafe(True)
    )
    return indexed.select(
        *PRICE_KEY,
        next_is_hotspot.alias("next_is_hotspot"),
        F.array(*features).alias("features")
    )


def _fit_log_odds(training: DataFrame) -> Column:
    """Return the fitted log-odds as a column expression, so scoring needs no model object on the executors."""
    row_count, positive_count = training.agg(
        F.count("*"), F.count_if("next_is_hotspot")
    ).first()
    if positive_count in (0, row_count):
        return F.lit(math.log((positive_count + 1) / (row_count - positive_count + 1)))
    labelled = training.select(
        F.col("next_is_hotspot").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        ).fit(labelled)
    finally:
        labelled.unpersist()
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))
