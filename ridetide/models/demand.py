"""Hourly demand forecasting per zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.clock import (
    EPOCH,
    HOUR,
    window_index,
    window_start_from_index,
    utc_hour,
    utc_weekday,
)
from ridetide.functions.pricing import is_request
from ridetide.operators.pricing import filter_timed_events
from ridetide.sources.scratch import materialize

WEEK_HOURS = 168
HALF_LIFE_HOURS = 2 * WEEK_HOURS

# Prior strengths: the number of requests at which a zone's own pattern carries as much weight as its prior.
HOURLY_PRIOR = 30.0
DAY_TYPE_PRIOR = 100.0


def forecast_demand(
    events: DataFrame, cut_off: datetime, horizon_hours: int = 72
) -> DataFrame:
    """Return predicted and actual hourly requests per grid zone from ``cut_off``, training only on earlier data.

    Each prediction is the product of last week's citywide daily volume for the day type (weekday or weekend),
    the hour's share of that day type, and the zone's share of that hour. Zone shares are shrunk towards the
    zone's overall share of requests to avoid overfitting low-volume zones. No requests are dropped as outliers:
    shares use exponential time decay, so requests with implausibly old timestamps get negligible weight.
    """
    first_hour, remainder = divmod(cut_off - EPOCH, HOUR)
    if remainder:
        raise ValueError("cut_off must be a whole hour")
    hour_no = F.col("hour_no")
    requests = filter_timed_events(events).filter(is_request())
    request_counts = requests.groupBy(
        "zone_id", window_index("event_time", HOUR).alias("hour_no")
    ).count()
    hourly_counts = materialize(request_counts.filter(grid.is_grid_code()))

    history = hourly_counts.filter(hour_no < first_hour).withColumns(
        {
            "age": first_hour - hour_no,
            "hour": utc_hour(window_start_from_index(hour_no, HOUR)),
        }
    )
    model = _fit(history)
    same_hour_of_day = F.sequence(
        first_hour + F.pmod(F.col("hour") - first_hour, F.lit(24)),
        F.lit(first_hour + horizon_hours + 24),
        F.lit(24),
    )
    forecast = model.withColumn("hour_no", F.explode(same_hour_of_day)).filter(
        (hour_no < first_hour + horizon_hours) & (F.col("weekend") == _is_weekend())
    )
    return forecast.join(hourly_counts, ["zone_id", "hour_no"], "left").select(
        "zone_id",
        window_start_from_index(hour_no, HOUR).alias("hour_start"),
        F.coalesce("count", F.lit(0)).alias("actual_demand"),
        "predicted_demand",
    )


def _fit(history: DataFrame) -> DataFrame:
    """Estimate the expected request count per zone, day type and hour of day."""
    weighted_history = history.select(
        "zone_id",
        _is_weekend().alias("weekend"),
        "hour",
        (F.col("count") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_HOURS)).alias(
            "weight"
        ),
        F.when(F.col("age") <= WEEK_HOURS, F.col("count")).alias("last_week"),
    )
    zone_hour_spine = (
        history.select("zone_id")
        .distinct()
        .withColumn("weekend", F.explode(F.lit([False, True])))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumns({"weight": F.lit(0.0), "last_week": F.lit(0)})
    )
    zone_hour_totals = (
        weighted_history.unionByName(zone_hour_spine)
        .groupBy("zone_id", "weekend", "hour")
        .agg(F.sum("weight").alias("weight"), F.sum("last_week").alias("last_week"))
    )

    def sum_over(*keys: str, column: str = "weight") -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    day_volume = sum_over("weekend", column="last_week") / F.when(
        F.col("weekend"), 2
    ).otherwise(5)
    hour_share = (sum_over("weekend", "hour") + 1) / (sum_over("weekend") + 24)
    zone_share = F.try_divide(
        sum_over("zone_id"), weighted_history.agg(F.sum("weight")).scalar()
    )
    zone_share = _posterior_share(
        zone_share, sum_over("zone_id", "hour"), sum_over("hour"), HOURLY_PRIOR
    )
    zone_share = _posterior_share(
        zone_share, F.col("weight"), sum_over("weekend", "hour"), DAY_TYPE_PRIOR
    )
    predicted = F.coalesce(day_volume * hour_share * zone_share, F.lit(0.0))
    return zone_hour_totals.select(
        "zone_id", "weekend", "hour", predicted.alias("predicted_demand")
    )


def _posterior_share(
    prior_share: Column, zone_total: Column, city_total: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of a share under a gamma prior, given observed versus expected requests."""
    return (
        prior_share
        * (zone_total + prior_strength)
        / (prior_share * city_total + prior_strength)
    )


def _is_weekend() -> Column:
    return utc_weekday(window_start_from_index("hour_no", HOUR)) >= 6
