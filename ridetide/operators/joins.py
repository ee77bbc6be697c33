"""Helpers for null-safe joins and size-based broadcasting."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 128 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left`` or ``full`` equi-join, keeping one copy of the join keys.

    Null keys match each other, since a null zone is priced like any other zone.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    )
    joined = left.join(right.withColumnsRenamed(right_keys), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a lookup table and broadcast it if it fits in ``limit_bytes``, to avoid shuffling the other side.

    If its estimated size exceeds the limit, the join shuffles and adaptive query execution handles skewed keys.
    """
    lookup = materialize(df)
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    size_bytes = (
        lookup.agg(
            F.sum(sum(string_sizes, F.lit(8 * (len(lookup.columns) + 1))))
        ).first()[0]
        or 0
    )
    return F.broadcast(lookup) if size_bytes <= limit_bytes else lookup
