"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_point(
    lat: ColumnOrName = "pickup_lat", lon: ColumnOrName = "pickup_lon"
) -> Column:
    """Check that latitude and longitude are in range. When used as a filter, this also drops null coordinates."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def haversine_distance_m(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Return the distance in metres between two points. The haversine formula stays accurate at short range."""
    sin_half_dlat = F.sin(F.radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(other_lon) - as_column(lon)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.when(haversine > 1.0, 1.0).otherwise(F.sqrt(haversine)))
    )


def to_cartesian_m(
    lat: ColumnOrName = "pickup_lat", lon: ColumnOrName = "pickup_lon"
) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian ``x``, ``y`` and ``z`` in metres.

    Euclidean distance in this space gives the same ordering as great-circle distance, with no discontinuity
    at the antimeridian or the poles.
    """
    parallel_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }
