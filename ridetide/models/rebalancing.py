"""Minimum-cost hourly rebalancing of supply from surplus zones to deficit zones."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.functions import grid
from ridetide.functions.clock import HOUR, window_index, window_start_from_index
from ridetide.operators.pricing import count_by_window
from ridetide.session import get_shuffle_partitions


def compute_hourly_balances(events: DataFrame) -> DataFrame:
    """Return pings minus requests for each hour and grid zone with at least one event."""
    return (
        count_by_window(events, HOUR)
        .where(grid.is_grid_code())
        .select(
            F.col("window_start").alias("hour_start"),
            "zone_id",
            (F.col("supply_count") - F.col("demand_count")).alias("balance"),
        )
    )


def plan_min_cost_moves(balances: DataFrame) -> DataFrame:
    """Plan moves of integer ``units`` that cover as much deficit as possible in the fewest grid steps.

    Hours are solved in parallel. Each is a transportation problem over at most 234 zones.
    """
    cells = balances.select(
        window_index("hour_start", HOUR).alias("hour_no"),
        grid.zone_to_cell_index().alias("cell"),
        "balance",
    )
    # Each hour is small in bytes but compute-heavy, so repartition explicitly to preserve parallelism.
    partitioned = cells.repartition(
        get_shuffle_partitions(balances.sparkSession), "hour_no"
    )
    moves = partitioned.groupBy("hour_no").applyInPandas(
        _plan_hour, "hour_no long, giver int, taker int, units long"
    )
    return moves.select(
        window_start_from_index("hour_no", HOUR).alias("hour_start"),
        grid.cell_index_to_zone("giver").alias("from_zone"),
        grid.cell_index_to_zone("taker").alias("to_zone"),
        "units",
    )


def summarise_plan(balances: DataFrame, moves: DataFrame) -> DataFrame:
    """Return hourly totals of surplus units, deficit units, moved units and grid steps travelled."""
    steps = F.abs(grid.grid_row("from_zone") - grid.grid_row("to_zone")) + F.abs(
        grid.grid_col("from_zone") - grid.grid_col("to_zone")
    )
    combined = balances.unionByName(moves, allowMissingColumns=True)
    totals = combined.groupBy("hour_start").agg(
        F.sum(F.greatest("balance", F.lit(0))).alias("surplus_units"),
        F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("deficit_units"),
        F.sum("units").alias("moved_units"),
        F.sum(F.col("units") * steps).alias("total_steps"),
    )
    return totals.fillna(0)


def _plan_hour(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("cell")
    cell_ids = cells["cell"].to_numpy()
    balance = cells["balance"].to_numpy()
    sources = cell_ids[balance > 0]
    targets = cell_ids[balance < 0]
    cost = np.abs(sources[:, None] // grid.COLS - targets // grid.COLS) + np.abs(
        sources[:, None] % grid.COLS - targets % grid.COLS
    )
    surplus = balance[balance > 0]
    deficit = -balance[balance < 0]
    flow = (
        _solve_min_cost_flow(surplus, deficit, cost)
        if balance.sum() >= 0
        else _solve_min_cost_flow(deficit, surplus, cost.T).T
    )
    source_idx, target_idx = np.nonzero(flow)
    moves = pd.DataFrame(
        {
            "giver": sources[source_idx],
            "taker": targets[target_idx],
            "units": flow[source_idx, target_idx],
        }
    )
    return moves.assign(hour_no=cells["hour_no"].iloc[0])


def _solve_min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Find the minimum-cost flow from rows to columns that meets all demand, using successive shortest paths.

    An augmenting path may cancel earlier flow and is filled to its bottleneck capacity, so runtime depends on
    the number of zones rather than the number of units.
    """
    supply = supply.copy()
    demand = demand.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while demand.any():
        col_parent, row_parent = _shortest_paths(supply > 0, flow > 0, cost)
        for target in np.flatnonzero(demand):
            forward_arcs, reverse_arcs = [(col_parent[target], target)], []
            while (column := row_parent[forward_arcs[-1][0]]) >= 0:
                reverse_arcs.append((forward_arcs[-1][0], column))
                forward_arcs.append((col_parent[column], column))
            source = forward_arcs[-1][0]
            units = min(
                supply[source], demand[target], *[flow[arc] for arc in reverse_arcs]
            )
            supply[source] -= units
            demand[target] -= units
            for arc in forward_arcs:
                flow[arc] += units
            for arc in reverse_arcs:
                flow[arc] -= units
    return flow


def _shortest_paths(
    has_supply: np.ndarray, has_flow: np.ndarray, cost: np.ndarray
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford from all rows with supply and return each column's parent row and each row's parent column."""
    num_rows, num_cols = cost.shape
    row_dist = np.where(has_supply, 0.0, np.inf)
    col_dist = np.full(num_cols, np.inf)
    col_parent = np.zeros(num_cols, dtype=int)
    row_parent = np.full(num_rows, -1)
    reverse_cost = np.where(has_flow, -cost, np.inf)
    updated_rows = np.flatnonzero(has_supply)
    while len(updated_rows):
        updated_cols = _relax(
            row_dist[updated_rows, None] + cost[updated_rows],
            updated_rows,
            col_dist,
            col_parent,
        )
        if not len(updated_cols):
            break
        updated_rows = _relax(
            col_dist[updated_cols, None] + reverse_cost.T[updated_cols],
            updated_cols,
            row_dist,
            row_parent,
        )
    return col_parent.tolist(), row_parent.tolist()


def _relax(
    candidate_dist: np.ndarray,
    from_nodes: np.ndarray,
    dist: np.ndarray,
    parent: np.ndarray,
) -> np.ndarray:
    """Relax arcs, updating ``dist`` and ``parent`` in place, and return the indices of the improved nodes."""
    min_dist = candidate_dist.min(axis=0)
    improved = np.flatnonzero(min_dist < dist)
    dist[improved] = min_dist[improved]
    parent[improved] = from_nodes[candidate_dist[:, improved].argmin(axis=0)]
    return improved
