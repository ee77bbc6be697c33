"""Modelling jobs on the event archive: forecasting, fleet planning, zone design and market analysis."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.models import (
    circulation,
    demand,
    elasticity,
    hotspots,
    rebalancing,
    rezoning,
    staging,
    withholding,
    zone_profiles,
)
from ridetide.operators.pricing import price_events
from ridetide.sources import tables
from ridetide.sources.scratch import materialize, new_scratch_path

TRAINING_CUTOFF = datetime(2025, 3, 12, tzinfo=UTC)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast hourly requests per zone for the three days after ``cutoff`` and return them with the actuals."""
    return demand.forecast_demand(tables.ride_events(spark, data_dir), cutoff)


def hotspot_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the next-window hotspot probability for each zone and window from ``cutoff`` onwards."""
    return hotspots.forecast_hotspots(
        price_events(tables.ride_events(spark, data_dir)), cutoff
    )


def driver_rebalancing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly minimum-distance driver moves from surplus to deficit zones and return the hourly totals."""
    balances = materialize(
        rebalancing.compute_hourly_balances(tables.ride_events(spark, data_dir))
    )
    moves = tables.write_table(
        rebalancing.plan_min_cost_moves(balances),
        output or new_scratch_path(spark, "moves"),
    )
    return rebalancing.summarise_plan(balances, moves)


def staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 25 driver staging points close to requested pickup locations."""
    return staging.find_staging_points(tables.ride_events(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank over requested rides to estimate the long-run distribution of drivers."""
    return circulation.compute_zone_pagerank(tables.ride_events(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four groups by daily demand profile, such as morning, evening or night peaks."""
    return zone_profiles.cluster_zones(tables.ride_events(spark, data_dir))


def redraw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose contiguous zones with balanced demand by splitting high-demand areas and merging low-demand cells."""
    return rezoning.propose_zones(tables.ride_events(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's price elasticity of demand and supply over the 15 minutes after a window."""
    return elasticity.estimate_price_elasticities(
        price_events(tables.ride_events(spark, data_dir))
    )


def supply_withholding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect driver inactivity and collusion rings that repeatedly go offline together until the price rises."""
    events = tables.ride_events(spark, data_dir)
    return withholding.find_rings(events, price_events(events))
