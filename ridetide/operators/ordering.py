"""Order-dependent operators that stay distributed under heavy key skew.

A window function shuffles all rows of a key to one task, or the entire dataset if there is no partition key.
These operators instead split large keys into ranges of similar size, using boundaries sampled from the data,
and carry only one row or one count from each range to the next. Results never depend on the boundaries chosen.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column
from ridetide.operators.joins import join_null_safe
from ridetide.session import get_shuffle_partitions
from ridetide.sources.scratch import materialize

# Sampled boundaries produce uneven ranges, so each task gets several ranges to balance the load.
RANGES_PER_TASK = 8

# About one row in this many is a boundary candidate. Smaller groups are not worth splitting.
BOUNDARY_SPACING = 64

# Documented layout of ``monotonically_increasing_id``: partition ID in the upper bits, row offset in the lower.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given order. Tied rows get consecutive numbers.

    Rows are sorted with Spark's range partitioning, and each partition is offset by the row count of the
    preceding ones. The sorted rows are materialized because a recomputed sort may pick different ranges.
    """
    # Using the input partition ID as the last sort key spreads large groups of identical rows across tasks.
    sorted_df = (
        df.withColumn("_input", F.spark_partition_id())
        .orderBy(*order_by, "_input")
        .drop("_input")
    )
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )

    row_offset = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    if len(indexed_df.inputFiles()) <= 1:
        return indexed_df.withColumn(output_col, row_offset + 1)
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_starts = list(
        accumulate((row_counts.get(i, 0) for i in range(max(row_counts))), initial=1)
    )
    return indexed_df.withColumn(
        output_col, F.get(F.lit(partition_starts), partition_id) + row_offset
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by``, using partial aggregation before the shuffle.

    With multiple sort columns, nulls sort first. A single sort column must not be null.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation, which is about twice as fast as sort aggregation.
        return df.groupBy(*keys).agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_cols]
        )
    last_row = F.max_by(F.struct(*value_cols), _position(order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the key's preceding row (null for its first row).

    ``order_by`` is ascending and must be unique within a key. Each range ends with its boundary row, which is
    replicated into the next range only to supply the lag value.
    """
    is_boundary = F.get("_cuts", "_range").eqNullSafe(_position(order_by))
    range_offsets = F.when(is_boundary, F.lit([0, 1])).otherwise(F.lit([0]))
    replicated_df = _assign_ranges(df, keys, order_by).withColumn(
        "_carried", F.explode(range_offsets)
    )
    range_window = Window.partitionBy(
        *keys, F.col("_range") + F.col("_carried")
    ).orderBy(*order_by)
    lagged_df = replicated_df.withColumn(
        "previous", F.lag(F.struct(*value_cols)).over(range_window)
    )
    return lagged_df.filter(F.col("_carried") == 0).select(*df.columns, "previous")


def with_last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``exprs`` with that expression's last non-null value over the key's earlier rows.

    On the union of two tables, this acts as an as-of join without generating row pairs. ``order_by`` is
    ascending and must be unique within a key. Negate a timestamp to look forward instead of backward.
    """
    ranged_df = _assign_ranges(df, keys, order_by).withColumns(
        {**exprs, "_carried": F.lit(False)}
    )

    # For keys that were split, carry one row into each following range with the last non-null values so far.
    last_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), _position(order_by))).alias(name)
        for name in exprs
    ]
    range_ends_df = (
        ranged_df.filter(F.col("_cuts").isNotNull())
        .groupBy(*keys, "_range")
        .agg(*last_values)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    carryover_df = range_ends_df.withColumns(
        {name: F.last(name, True).over(cumulative_window) for name in exprs}
    )
    carryover_df = carryover_df.withColumns(
        {"_range": F.col("_range") + 1, "_carried": F.lit(True)}
    )

    preceding_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined_df = ranged_df.drop("_cuts").unionByName(
        carryover_df, allowMissingColumns=True
    )
    filled_df = combined_df.withColumns(
        {name: F.last(name, True).over(preceding_window) for name in exprs}
    )
    return filled_df.filter(~F.col("_carried")).select(*df.columns, *exprs)


def _position(order_by: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *[as_column(sort_col).alias(f"by_{i}") for i, sort_col in enumerate(order_by)]
    )


def _assign_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_cuts``, the key's sorted range boundaries, and ``_range``, the number of boundaries before the row.

    Boundaries are sampled uniformly from the whole table, so keys are split in proportion to their size and most
    are not split at all. Sampling is hash-based, so a recomputed stage picks the same boundaries.
    """
    search_steps = (
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    max_boundaries = (1 << search_steps) - 1
    sort_key = _position(order_by)

    row_hash = F.shiftrightunsigned(F.xxhash64(*keys, *order_by), 2)
    sampled_df = (
        df.filter(row_hash < (1 << 62) // BOUNDARY_SPACING)
        .groupBy(row_hash % max_boundaries)
        .agg(F.min(F.struct(row_hash, *keys, sort_key.alias("_position"))).alias("cut"))
        .select("cut.*")
    )
    boundaries_df = sampled_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )

    # The broadcast holds at most ``max_boundaries`` sort keys, regardless of table size.
    ranged_df = join_null_safe(df, F.broadcast(boundaries_df), keys, "left").withColumn(
        "_range", F.lit(0)
    )
    # Binary search with one projection per step. Never filter on ``_range``: predicate pushdown would double
    # the size of the filter expression at each step.
    for step in reversed(range(search_steps)):
        is_past_boundary = (
            F.get("_cuts", F.col("_range") + ((1 << step) - 1)) < sort_key
        )
        ranged_df = ranged_df.withColumn(
            "_range", F.col("_range") + F.when(is_past_boundary, 1 << step).otherwise(0)
        )
    return ranged_df
