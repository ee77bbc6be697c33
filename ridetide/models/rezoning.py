"""Demand-balanced pricing zones, proposed as a replacement for equal-area grid cells."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.pricing import is_request

# Zone boundaries align to patches of 0.001 degrees (about a city block). The full grid is 260 by 90 patches.
PATCH_SIDE = 1_000

_PATCHES_PER_CELL = grid.CELL_SIDE // PATCH_SIDE
_KM_PER_DEGREE = (grid.KM_PER_DEGREE_LAT, grid.KM_PER_DEGREE_LON)

BoundingBox = tuple[slice, slice]


def propose_zones(events: DataFrame, zone_count: int = 64) -> DataFrame:
    """Partition the grid into non-overlapping rectangles with roughly equal pickup counts.

    The area is recursively bisected across its longer side at the median pickup, so zones are contiguous and
    compact: small in the busy core and spanning many existing cells in the outskirts. Fewer than ``zone_count``
    zones are returned only if a single patch exceeds one zone's share of demand. ``load_ratio`` is a zone's
    demand relative to the mean, and ``grid_cells`` is its area in existing grid cells.
    """
    patch_keys = [
        grid.latitude_to_row("pickup_lat", PATCH_SIDE).alias("row"),
        grid.longitude_to_col("pickup_lon", PATCH_SIDE).alias("col"),
    ]
    patches = events.where(is_request()).groupBy(*patch_keys).count().dropna()
    zones = patches.groupBy().applyInPandas(
        lambda pdf: _build_zones(pdf, zone_count),
        "zone_no int, south int, north int, west int, east int, "
        "request_count long, demand_share double, load_ratio double",
    )
    area = (F.col("north") - F.col("south")) * (F.col("east") - F.col("west"))
    return zones.select(
        "zone_no",
        ((grid.SOUTH_EDGE + F.col("south") * PATCH_SIDE) / 1e6).alias("min_lat"),
        ((grid.SOUTH_EDGE + F.col("north") * PATCH_SIDE) / 1e6).alias("max_lat"),
        ((grid.WEST_EDGE + F.col("west") * PATCH_SIDE) / 1e6).alias("min_lon"),
        ((grid.WEST_EDGE + F.col("east") * PATCH_SIDE) / 1e6).alias("max_lon"),
        (area / _PATCHES_PER_CELL**2).alias("grid_cells"),
        "request_count",
        "demand_share",
        "load_ratio",
    )


def _build_zones(patches: pd.DataFrame, zone_count: int) -> pd.DataFrame:
    demand = np.zeros(
        (grid.ROWS * _PATCHES_PER_CELL, grid.COLS * _PATCHES_PER_CELL), dtype=np.int64
    )
    demand[patches["row"], patches["col"]] = patches["count"]
    boxes = _bisect_box(
        demand, (slice(0, demand.shape[0]), slice(0, demand.shape[1])), zone_count
    )
    zones = pd.DataFrame(
        [
            (rows.start, rows.stop, cols.start, cols.stop, demand[rows, cols].sum())
            for rows, cols in boxes
        ],
        columns=["south", "north", "west", "east", "request_count"],
    ).sort_values(["south", "west"])
    share = zones["request_count"] / demand.sum()
    return zones.assign(
        zone_no=range(1, len(zones) + 1),
        demand_share=share,
        load_ratio=share * len(zones),
    )


def _bisect_box(
    demand: np.ndarray, box: BoundingBox, zone_count: int
) -> Iterator[BoundingBox]:
    box_demand = demand[box]
    splittable_axes = [
        axis for axis in (0, 1) if np.count_nonzero(box_demand.sum(axis=1 - axis)) > 1
    ]
    if zone_count == 1 or not splittable_axes:
        yield box
        return
    axis = max(
        splittable_axes, key=lambda dim: box_demand.shape[dim] * _KM_PER_DEGREE[dim]
    )
    cdf = box_demand.sum(axis=1 - axis).cumsum() / box_demand.sum()
    split_error = np.where(
        (cdf > 0) & (cdf < 1), np.abs(cdf - zone_count // 2 / zone_count), np.inf
    )
    # Break ties, such as those across a region with no demand, by taking the middle split.
    split_idx = int(np.median(np.flatnonzero(split_error == split_error.min())))
    lower_count = min(max(round(cdf[split_idx] * zone_count), 1), zone_count - 1)

    boundary = box[axis].start + split_idx + 1
    lower = slice(box[axis].start, boundary)
    upper = slice(boundary, box[axis].stop)
    for half, count in [(lower, lower_count), (upper, zone_count - lower_count)]:
        yield from _bisect_box(
            demand, (half, box[1]) if axis == 0 else (box[0], half), count
        )
