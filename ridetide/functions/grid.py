"""Conversions between zone codes such as ``ZONE-C3``, grid cells and coordinates.

Coordinates are rounded to integer microdegrees, so a point on a boundary always maps to the same cell.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column, floor_div

# A zone code consists of the prefix, a row letter (A-Z) and a column digit (1-9).
CODE_PREFIX = "ZONE-"
CODE_PATTERN = CODE_PREFIX + "[A-Z][1-9]"
ROWS = 26
COLS = 9
CELLS = ROWS * COLS

# Centre of the first cell and the cell side length, in microdegrees.
FIRST_CENTRE_LAT = 40_750_000
FIRST_CENTRE_LON = -73_980_000
CELL_SIDE = 10_000

SOUTH_EDGE = FIRST_CENTRE_LAT - CELL_SIDE // 2
WEST_EDGE = FIRST_CENTRE_LON - CELL_SIDE // 2
NORTH_EDGE = SOUTH_EDGE + ROWS * CELL_SIDE
EAST_EDGE = WEST_EDGE + COLS * CELL_SIDE

# Kilometres per degree at the grid's latitude, for planar distances.
KM_PER_DEGREE_LAT = 111.0
KM_PER_DEGREE_LON = 84.0

OFF_GRID = "off_grid"


def is_grid_code(zone: ColumnOrName = "zone_id") -> Column:
    """Check whether the value is a valid zone code, without trimming or case folding. Null returns false."""
    zone = as_column(zone)
    return zone.isNotNull() & zone.rlike(rf"\A{CODE_PATTERN}\z")


def row_letter(zone: ColumnOrName = "zone_id") -> Column:
    """Return the row letter of a zone code, or null if the code is invalid."""
    return F.when(is_grid_code(zone), F.substring(zone, -2, 1))


def grid_row(zone: ColumnOrName = "zone_id") -> Column:
    """Return the zero-based row index of a zone code, or null if the code is invalid."""
    return F.ascii(row_letter(zone)) - ord("A")


def grid_col(zone: ColumnOrName = "zone_id") -> Column:
    """Return the zero-based column index of a zone code, or null if the code is invalid."""
    return F.when(is_grid_code(zone), F.ascii(F.substring(zone, -1, 1)) - ord("1"))


def zone_to_cell_index(zone: ColumnOrName = "zone_id") -> Column:
    """Return the zero-based cell index, which sorts in zone code order, or null if the code is invalid."""
    return grid_row(zone) * COLS + grid_col(zone)


def zone_code(row: ColumnOrName, col: ColumnOrName) -> Column:
    """Build a zone code from zero-based row and column indices."""
    return F.concat(
        F.lit(CODE_PREFIX),
        F.char(as_column(row) + ord("A")),
        F.char(as_column(col) + ord("1")),
    )


def cell_index_to_zone(cell_index: ColumnOrName) -> Column:
    """Convert a cell index to its zone code. Inverse of ``zone_to_cell_index``."""
    return zone_code(floor_div(cell_index, COLS), as_column(cell_index) % COLS)


def row_latitude(row: ColumnOrName, offset: float = 0.5) -> Column:
    """Return the latitude in degrees at a fractional ``offset`` into a row (0 = southern edge, 0.5 = centre)."""
    return (SOUTH_EDGE + (as_column(row) + offset) * CELL_SIDE) / 1e6


def col_longitude(col: ColumnOrName, offset: float = 0.5) -> Column:
    """Return the longitude in degrees at a fractional ``offset`` into a column (0 = western edge, 0.5 = centre)."""
    return (WEST_EDGE + (as_column(col) + offset) * CELL_SIDE) / 1e6


def latitude_to_row(lat: ColumnOrName, cell_size: int = CELL_SIDE) -> Column:
    """Return the row index for a latitude, or null outside the grid. Boundary values map to the northern row.

    A smaller ``cell_size`` divides the same area into finer rows.
    """
    return _bin_coordinate(lat, SOUTH_EDGE, NORTH_EDGE, cell_size)


def longitude_to_col(lon: ColumnOrName, cell_size: int = CELL_SIDE) -> Column:
    """Return the column index for a longitude, or null outside the grid. Boundary values map to the eastern column."""
    return _bin_coordinate(lon, WEST_EDGE, EAST_EDGE, cell_size)


def point_to_cell_index(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the index of the cell containing a point (see ``zone_to_cell_index``), or null outside the grid."""
    return latitude_to_row(lat) * COLS + longitude_to_col(lon)


def _bin_coordinate(
    degrees: ColumnOrName, low: int, high: int, cell_size: int
) -> Column:
    degrees = as_column(degrees)
    microdegrees = F.signum(degrees) * F.floor(F.abs(degrees) * 1e6 + 0.5)
    return F.when(
        microdegrees.between(low, high - 1), F.floor((microdegrees - low) / cell_size)
    ).cast("int")
