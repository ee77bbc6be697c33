"""Driver staging points, found by k-means clustering of request pickup locations."""

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.pricing import is_request
from ridetide.models.kmeans import fit_kmeans, init_kmeans_plus_plus
from ridetide.sources.scratch import materialize

Point = tuple[float, float]

_COORDINATES = ["pickup_lat", "pickup_lon"]
_SOUTH_WEST = np.array([grid.SOUTH_EDGE, grid.WEST_EDGE]) / 1e6
_NORTH_EAST = np.array([grid.NORTH_EDGE, grid.EAST_EDGE]) / 1e6
_KM_PER_DEGREE = np.array([grid.KM_PER_DEGREE_LAT, grid.KM_PER_DEGREE_LON])
_PATCH_SIDE = 2_000


def find_staging_points(
    events: DataFrame, num_clusters: int = 25, tolerance: float = 0.005
) -> DataFrame:
    """Cluster the pickups on the grid and return ``num_clusters`` centres, each with its pickup count and cost.

    Centres are initialised from pickups aggregated into patches of about 200 metres (roughly 6,000 on the grid).
    Full passes over the pickups then refine them until the next relative cost improvement would be at most
    ``tolerance``; one pass is usually enough. Fewer centres are returned only if there are fewer distinct pickups.
    """
    lat = F.col("pickup_lat")
    lon = F.col("pickup_lon")
    (south, west), (north, east) = _SOUTH_WEST.tolist(), _NORTH_EAST.tolist()
    pickups = events.where(
        is_request() & lat.between(south, north) & lon.between(west, east)
    ).select(lat, lon)

    centres = _seed_centres(pickups, num_clusters)
    while True:
        assigned = _assign_nearest_centre(pickups, centres)
        clusters = materialize(
            assigned.groupBy("point_no").agg(
                F.count("*").alias("request_count"),
                F.sum("squared_km").alias("squared_km"),
                F.struct(_clamped_mean(lat), _clamped_mean(lon)).alias("mean"),
            )
        )
        stats = clusters.collect()
        improvement = sum(
            row.request_count
            * _squared_distance_km(row.mean, centres[row.point_no - 1])
            for row in stats
        )
        cost = sum(row.squared_km for row in stats)
        extra_centres = (
            _find_farthest_pickups(assigned, num_clusters - len(stats))
            if len(stats) < num_clusters and cost > 0
            else []
        )
        if not stats or (
            not extra_centres
            and len(stats) == len(centres)
            and improvement <= tolerance * cost
        ):
            break
        centres = sorted({*[tuple(row.mean) for row in stats], *extra_centres})

    centre_idx = F.col("point_no") - 1
    return clusters.select(
        "point_no",
        F.get(F.lit([centre[0] for centre in centres]), centre_idx).alias("centre_lat"),
        F.get(F.lit([centre[1] for centre in centres]), centre_idx).alias("centre_lon"),
        "request_count",
        "squared_km",
    )


def _squared_distance_km(
    point: Point | tuple[Column, Column], centre: Point
) -> float | Column:
    north_km = (point[0] - centre[0]) * grid.KM_PER_DEGREE_LAT
    east_km = (point[1] - centre[1]) * grid.KM_PER_DEGREE_LON
    return north_km * north_km + east_km * east_km


def _clamped_mean(value: Column) -> Column:
    # Clamp to [min, max] so the mean of identical points is exact despite floating-point rounding.
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def _assign_nearest_centre(pickups: DataFrame, centres: list[Point]) -> DataFrame:
    point = (F.col("pickup_lat"), F.col("pickup_lon"))
    with_distances = pickups.withColumn(
        "distances",
        F.array(*[_squared_distance_km(point, centre) for centre in centres]),
    )
    min_sq_distance = F.array_min("distances")
    return with_distances.withColumns(
        {
            "point_no": F.array_position("distances", min_sq_distance).cast("int"),
            "squared_km": min_sq_distance,
        }
    )


def _find_farthest_pickups(assigned: DataFrame, limit: int) -> list[Point]:
    """Return up to ``limit`` candidate centres: the farthest pickup in each cluster, by descending distance."""
    farthest = F.max(F.struct("squared_km", "pickup_lat", "pickup_lon")).alias("pickup")
    candidates = (
        assigned.where(F.col("squared_km") > 0)
        .groupBy("point_no")
        .agg(farthest)
        .collect()
    )
    return [
        tuple(pickup[1:])
        for pickup in sorted((row.pickup for row in candidates), reverse=True)[:limit]
    ]


def _seed_centres(pickups: DataFrame, num_clusters: int) -> list[Point]:
    patch_keys = [
        grid.latitude_to_row("pickup_lat", _PATCH_SIDE).alias("row"),
        grid.longitude_to_col("pickup_lon", _PATCH_SIDE).alias("col"),
    ]
    patches = pickups.groupBy(*patch_keys).agg(
        *[_clamped_mean(F.col(name)).alias(name) for name in _COORDINATES],
        F.count("*").alias("requests"),
    )
    init_centres = patches.groupBy().applyInPandas(
        lambda pdf: _cluster_patches(pdf, num_clusters), pickups.schema
    )
    # With no pickups, fall back to a placeholder centre. Its cluster is empty, so it never appears in the result.
    return sorted(map(tuple, init_centres.collect())) or [tuple(_SOUTH_WEST.tolist())]


def _cluster_patches(patches: pd.DataFrame, num_clusters: int) -> pd.DataFrame:
    patches = patches.sort_values(_COORDINATES)
    if len(patches) <= num_clusters:
        return patches[_COORDINATES]
    points = (patches[_COORDINATES].to_numpy() - _SOUTH_WEST) * _KM_PER_DEGREE
    weights = patches["requests"].to_numpy()
    sampled_centres = init_kmeans_plus_plus(points, weights, num_clusters, seed=0)
    # Also initialise from a uniform lattice, so the result is never worse than that baseline.
    side = math.isqrt(num_clusters)
    lattice = (
        (np.array(list(product(range(side), repeat=2))) + 0.5)
        / side
        * (_NORTH_EAST - _SOUTH_WEST)
        * _KM_PER_DEGREE
    )
    initialisations = [
        sampled_centres,
        np.vstack([lattice, sampled_centres[len(lattice) :]]),
    ]
    best = min(
        (fit_kmeans(points, weights, init, 1e-4) for init in initialisations),
        key=lambda clustering: clustering.cost,
    )
    return pd.DataFrame(
        best.centres / _KM_PER_DEGREE + _SOUTH_WEST, columns=_COORDINATES
    )
