"""Label formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column, floor_div

# Labels for the dashboard's hotspot column.
HOTSPOT_YES = "🔥 Yes"
HOTSPOT_NO = "No"

_FRACTION_BITS = 52


def surge_label(multiplier: ColumnOrName = "surge_multiplier") -> Column:
    """Format a multiplier as ``x`` plus two decimals, rounding the exact binary value half up as browsers do.

    41/40 is stored as slightly less than 1.025 and must display as ``x1.02``, while 9/8 is exact and displays
    as ``x1.13``. Spark's built-in rounding functions each get one of the two wrong. For values >= 1, a double's
    fractional part is an integer multiple of 2^-52, so fixed-point arithmetic at that scale is exact.
    """
    multiplier = as_column(multiplier)
    integer_part = F.floor(multiplier)
    scaled_fraction = ((multiplier - integer_part) * float(1 << _FRACTION_BITS)).cast(
        "long"
    )
    hundredths = integer_part * 100 + F.shiftright(
        scaled_fraction * 100 + (1 << (_FRACTION_BITS - 1)), _FRACTION_BITS
    )
    return F.concat(
        F.lit("x"),
        floor_div(hundredths, 100).cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
    )


def hotspot_label(is_hotspot: ColumnOrName = "is_hotspot") -> Column:
    """Return the label for a hotspot flag, treating null as false."""
    return F.when(as_column(is_hotspot), HOTSPOT_YES).otherwise(HOTSPOT_NO)
