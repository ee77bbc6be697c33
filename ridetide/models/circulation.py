"""Stationary distribution of drivers across zones, modeled as a random walk over ride requests."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.pricing import is_request


def compute_zone_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each grid zone's outbound and inbound request counts and its stationary probability (PageRank).

    A driver follows one of the zone's requests with probability ``damping``. Otherwise, or if the zone has no
    requests, the driver teleports to a random zone. Spark aggregates the transitions into a matrix of at most
    234 by 234, and one linear solve replaces the roughly 100 shuffles needed to iterate to the same precision.
    """
    if not 0.0 <= damping < 1.0:
        raise ValueError("follow must be at least 0 and below 1")
    destination = grid.point_to_cell_index("dropoff_lat", "dropoff_lon").alias(
        "destination"
    )
    request_counts = events.where(is_request()).groupBy("zone_id", destination).count()
    transitions = request_counts.select(
        grid.zone_to_cell_index().alias("origin"), "destination", "count"
    ).dropna()
    # Add a zero-count row so the single group exists even when there are no requests.
    transitions = transitions.union(
        events.sparkSession.range(1, numPartitions=1).select(F.lit(0), F.lit(0), "id")
    )
    ranks = transitions.groupBy().applyInPandas(
        lambda counts: _solve_stationary_distribution(counts, damping),
        "cell int, moves_out long, moves_in long, long_run_share double",
    )
    return ranks.select(
        grid.cell_index_to_zone("cell").alias("zone_id"), *ranks.columns[1:]
    )


def _solve_stationary_distribution(
    transitions: pd.DataFrame, damping: float
) -> pd.DataFrame:
    counts = np.zeros((grid.CELLS, grid.CELLS), dtype=np.int64)
    np.add.at(
        counts,
        (transitions["origin"], transitions["destination"]),
        transitions["count"],
    )
    moves_out = counts.sum(axis=1)
    damped_matrix = damping * counts / np.maximum(moves_out, 1)[:, None]
    # Teleportation is uniform, so PageRank is proportional to the expected visits when one walk starts in each zone.
    visits = np.linalg.solve(np.eye(grid.CELLS) - damped_matrix.T, np.ones(grid.CELLS))
    return pd.DataFrame(
        {
            "cell": np.arange(grid.CELLS),
            "moves_out": moves_out,
            "moves_in": counts.sum(axis=0),
            "long_run_share": visits / visits.sum(),
        }
    )
