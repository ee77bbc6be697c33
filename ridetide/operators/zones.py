"""Zone grid operators: coverage, reported versus actual zones, zone code repair, and flows between zones."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetide.functions import floor_div, grid
from ridetide.functions.geo import is_valid_point
from ridetide.functions.pricing import demand_count, is_request, supply_count
from ridetide.operators.pricing import count_by_window, price_counts
from ridetide.rules import STANDARD_RULE, PricingRule


def build_zone_grid(
    spark: SparkSession, num_rows: int = grid.ROWS, num_cols: int = grid.COLS
) -> DataFrame:
    """Return one row per grid cell, with its zone code, position and centre."""
    if not (0 < num_rows <= grid.ROWS and 0 < num_cols <= grid.COLS):
        raise ValueError(
            f"Zone codes cover at most {grid.ROWS} rows and {grid.COLS} columns."
        )
    cells = spark.range(num_rows * num_cols, numPartitions=1).select(
        floor_div("id", num_cols).cast("int").alias("grid_row"),
        (F.col("id") % num_cols).cast("int").alias("grid_col"),
    )
    return cells.select(
        grid.zone_code("grid_row", "grid_col").alias("zone_id"), "*", *_centre_columns()
    )


def compute_grid_coverage(
    events: DataFrame, num_rows: int = grid.ROWS, num_cols: int = grid.COLS
) -> DataFrame:
    """Return event, demand and supply counts for every grid cell, with zeros for cells without events."""
    zone_counts = events.groupBy("zone_id").agg(
        F.count("*").alias("event_count"), demand_count(), supply_count()
    )
    cells = build_zone_grid(events.sparkSession, num_rows, num_cols)
    return cells.join(zone_counts, "zone_id", "left").fillna(0, zone_counts.columns[1:])


def get_zone_centres(events: DataFrame) -> DataFrame:
    """Return the position, centre and bounds of each distinct zone. All are null for a malformed code."""
    zones = events.select("zone_id").distinct()
    zone_positions = zones.withColumns(
        {"grid_row": grid.grid_row(), "grid_col": grid.grid_col()}
    )
    return zone_positions.select(
        "*",
        *_centre_columns(),
        grid.row_latitude("grid_row", 0.0).alias("min_lat"),
        grid.row_latitude("grid_row", 1.0).alias("max_lat"),
        grid.col_longitude("grid_col", 0.0).alias("min_lon"),
        grid.col_longitude("grid_col", 1.0).alias("max_lon"),
    )


def find_zone_mismatches(events: DataFrame) -> DataFrame:
    """For each reported zone, return the other zones its pickups fall in, with their counts and shares."""
    pair_counts = _count_by_zone_and_cell(events, "pickup_lat", "pickup_lon")
    renamed = pair_counts.toDF("zone_id", "located_zone", "event_count", "share")
    return renamed.filter(F.col("zone_id") != F.col("located_zone"))


def compute_zone_flows(events: DataFrame) -> DataFrame:
    """Count requests per origin-destination zone pair, with each pair's share of the origin's requests."""
    pair_counts = _count_by_zone_and_cell(
        events.filter(is_request()), "dropoff_lat", "dropoff_lon"
    )
    return pair_counts.toDF("from_zone", "to_zone", "request_count", "share")


def repaired_zone() -> Column:
    """Return the trimmed, uppercased zone code, falling back to the pickup's cell, or null if neither is valid."""
    # Uppercase ASCII only: Unicode case mapping would turn look-alikes such as the dotless i into row letters.
    normalized = F.translate(F.trim("zone_id"), ascii_lowercase, ascii_uppercase)
    pickup_zone = grid.zone_code(
        grid.latitude_to_row("pickup_lat"), grid.longitude_to_col("pickup_lon")
    )
    return (
        F.when(grid.is_grid_code(), F.col("zone_id"))
        .when(grid.is_grid_code(normalized), normalized)
        .otherwise(pickup_zone)
    )


def price_by_repaired_zone(
    events: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute prices by ``repaired_zone``, with the number of events in each window whose zone was changed."""
    repaired = events.withColumns(
        {"claimed_zone": F.col("zone_id"), "zone_id": repaired_zone()}
    )
    repaired_count = F.count_if(
        ~F.col("zone_id").eqNullSafe(F.col("claimed_zone"))
    ).alias("repaired_count")
    return price_counts(
        count_by_window(repaired, rule.window, repaired_count), rule
    ).drop("window_end")


def find_price_cliffs(prices: DataFrame, min_step: float = 1.0) -> DataFrame:
    """Count the windows in which a zone's multiplier was at least ``min_step`` above one of its four neighbours'.

    Only windows in which both zones had a price are compared. ``cliff_requests`` counts the higher-priced zone's
    requests in those windows: riders who could have paid less by walking across the border.
    """
    cells = prices.filter(grid.is_grid_code()).withColumns(
        {"row": grid.grid_row(), "col": grid.grid_col()}
    )
    # Group by border midpoint, in half-cell units. Adjacent zones share one, so each group has at most two prices.
    midpoints = [
        F.struct(
            (2 * F.col("row") + row_offset).alias("y"),
            (2 * F.col("col") + col_offset).alias("x"),
        )
        for row_offset, col_offset in [(1, 0), (-1, 0), (0, 1), (0, -1)]
    ]
    zone_price = F.struct("surge_multiplier", "zone_id", "demand_count")
    borders = (
        cells.select(
            "window_start", zone_price.alias("side"), F.inline(F.array(*midpoints))
        )
        .groupBy("window_start", "y", "x")
        .agg(F.max("side").alias("dear"), F.min("side").alias("cheap"))
        .withColumn(
            "step", F.col("dear.surge_multiplier") - F.col("cheap.surge_multiplier")
        )
    )
    cliffs = borders.filter((F.col("step") >= min_step) & (F.col("step") > 0))
    return cliffs.groupBy(
        F.col("dear.zone_id").alias("zone_id"),
        F.col("cheap.zone_id").alias("cheaper_zone"),
    ).agg(
        F.count("*").alias("cliff_windows"),
        F.sum("dear.demand_count").alias("cliff_requests"),
        F.avg("step").alias("mean_step"),
    )


def _centre_columns() -> list[Column]:
    return [
        grid.row_latitude("grid_row").alias("centre_lat"),
        grid.col_longitude("grid_col").alias("centre_lon"),
    ]


def _count_by_zone_and_cell(events: DataFrame, lat_col: str, lon_col: str) -> DataFrame:
    """Count events by zone and the cell containing the given point, with each count's share of the zone total."""
    valid_events = events.filter(is_valid_point(lat_col, lon_col) & grid.is_grid_code())
    counts = valid_events.groupBy(
        "zone_id", grid.point_to_cell_index(lat_col, lon_col).alias("cell")
    ).count()
    return counts.select(
        "zone_id",
        F.coalesce(grid.cell_index_to_zone("cell"), F.lit(grid.OFF_GRID)),
        "count",
        F.col("count") / F.sum("count").over(Window.partitionBy("zone_id")),
    )
