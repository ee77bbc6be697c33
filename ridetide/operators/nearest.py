"""Exact nearest-neighbour search that matches each request to a recently available driver.

Joining requests to all nearby pings would scale quadratically with traffic. Instead, both are partitioned into
search groups, one per time slot and spatial tile, and each task queries a bounding-box tree built over its pings.
A ping is replicated to every group in which it could match, so no matches are lost at tile or slot boundaries.

If a group is too large for one task, its pings are split into spatially compact blocks. Each request queries the
nearest block first, and then only the blocks whose bounding box could contain a closer ping.
"""

import math
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions import floor_div
from ridetide.functions.clock import micros, window_index
from ridetide.functions.geo import EARTH_RADIUS_M, to_cartesian_m, is_valid_point
from ridetide.functions.pricing import is_ping, is_request
from ridetide.operators.joins import broadcast_if_small
from ridetide.operators.ordering import number_rows
from ridetide.operators.ping_tree import PingTree
from ridetide.operators.pricing import filter_timed_events
from ridetide.session import get_shuffle_partitions
from ridetide.sources.scratch import materialize

# Tile side length as a multiple of the search radius. Larger tiles replicate fewer pings across boundaries.
TILE_RADII = 16

_AXES = ("x", "y", "z")
_REQUEST = ("row_id", "request_id", "zone_id", "event_time", *_AXES, "slot", "search")
_BLOCK = ["search", "slot", "block"]

# Steps per metre and bits per axis of the Z-order curve used to split an oversized group's pings into blocks.
_CURVE_STEPS, _CURVE_BITS = 64, 20


def find_nearest_drivers(
    events: DataFrame,
    radius_m: float = 500.0,
    lookback: timedelta = timedelta(minutes=5),
    search_rows: int = 100_000,
) -> DataFrame:
    """Match each request to the nearest driver who pinged within ``radius_m`` and at most ``lookback`` earlier.

    Args:
        search_rows: Approximate number of rows a task searches at once. Does not affect the resulting distances.
    """
    is_valid = is_valid_point() & (
        is_request() | (is_ping() & F.col("driver_id").isNotNull())
    )
    points = (
        filter_timed_events(events)
        .filter(is_valid)
        .select(
            F.lit(0).alias("row_id"),
            F.when(is_request(), F.col("request_id")).alias("request_id"),
            F.when(is_request(), F.col("zone_id")).alias("zone_id"),
            "event_time",
            *[value.alias(axis) for axis, value in to_cartesian_m().items()],
            F.when(is_ping(), F.col("driver_id")).alias("driver_id"),
        )
    )
    reach = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    searches = _assign_search_groups(points, reach, lookback)
    skewed_keys = broadcast_if_small(
        searches.groupBy("search").count().filter(F.col("count") > search_rows)
    )
    regular, skewed = (
        searches.join(skewed_keys, "search", how) for how in ("left_anti", "left_semi")
    )
    matches = _answer(regular.withColumn("task", F.col("search")), reach, lookback)
    if not skewed_keys.isEmpty():
        matches = matches.union(
            _find_nearest_in_blocks(skewed, reach, lookback, search_rows)
        )

    distance = 2 * EARTH_RADIUS_M * F.asin(F.col("chord") / (2 * EARTH_RADIUS_M))
    return matches.select(
        "request_id", "zone_id", "event_time", "driver_id", distance.alias("distance_m")
    )


def _assign_search_groups(
    points: DataFrame, reach: float, lookback: timedelta
) -> DataFrame:
    """Assign each request to one search group, and each ping to all groups in ``reach`` for its slot and the next."""
    is_ping_row = F.col("driver_id").isNotNull()
    margin = F.when(is_ping_row, reach).otherwise(0.0)
    tile_size = reach * TILE_RADII
    event_slot = window_index("event_time", lookback)
    exploded = points.withColumn(
        "slot", F.explode(F.sequence(event_slot, event_slot + is_ping_row.cast("long")))
    )
    for axis in _AXES:
        tiles = F.sequence(
            F.floor((F.col(axis) - margin) / tile_size),
            F.floor((F.col(axis) + margin) / tile_size),
        )
        exploded = exploded.withColumn(f"tile_{axis}", F.explode(tiles))
    search_key = F.xxhash64("slot", *[f"tile_{axis}" for axis in _AXES])
    return exploded.select(*points.columns, "slot", search_key.alias("search"))


def _find_nearest_in_blocks(
    searches: DataFrame, reach: float, lookback: timedelta, search_rows: int
) -> DataFrame:
    searches = materialize(
        searches.withColumn("row_id", F.monotonically_increasing_id())
    )
    requests, pings = searches.filter(F.isnull("driver_id")), searches.filter(
        F.isnotnull("driver_id")
    )
    pings = number_rows(pings, ["search", _curve_position(), "event_time"], "row_no")
    pings = pings.select(
        *searches.columns, floor_div("row_no", search_rows).alias("block")
    )

    offset_us = _slot_offset_us(lookback)
    boxes = broadcast_if_small(
        pings.groupBy(*_BLOCK).agg(
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
            F.min(F.when(offset_us >= 0, offset_us)).alias("serves_from"),
            F.max(F.when(offset_us < 0, offset_us + micros(lookback))).alias(
                "serves_until"
            ),
        )
    )
    axis_deltas = [
        F.expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)")
        for axis in _AXES
    ]
    box_distance = F.sqrt(sum(delta * delta for delta in axis_deltas))
    in_range = (
        (F.col("serves_from") <= offset_us) | (F.col("serves_until") >= offset_us)
    ) & (box_distance <= reach)

    def query_blocks(queries: DataFrame) -> DataFrame:
        """Run ``(request, block)`` queries, replicating each block once per ``search_rows`` queries to limit skew."""
        queries = materialize(queries.select(*_REQUEST, "block"))
        copies = broadcast_if_small(
            queries.groupBy(*_BLOCK).agg(
                F.ceil(F.count("*") / search_rows).alias("copies")
            )
        )
        salted_queries = queries.join(copies, _BLOCK).withColumn(
            "copy", F.pmod(F.xxhash64("row_id"), "copies")
        )
        replicas = pings.join(copies, _BLOCK).withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        combined = salted_queries.unionByName(replicas, allowMissingColumns=True)
        return _answer(
            combined.withColumn("task", F.xxhash64(*_BLOCK, "copy")), reach, lookback
        )

    candidate_blocks = requests.join(boxes, ["search", "slot"]).filter(in_range)
    nearest = materialize(
        candidate_blocks.groupBy(*_REQUEST).agg(
            F.min_by("block", box_distance).alias("block")
        )
    )
    initial = materialize(
        query_blocks(nearest).join(
            nearest.select("row_id", F.col("block").alias("asked")), "row_id"
        )
    )
    may_be_closer = (F.col("block") != F.col("asked")) & F.coalesce(
        box_distance < F.col("chord") - 1e-9, F.lit(True)
    )
    refined = query_blocks(
        initial.join(boxes, ["search", "slot"]).filter(in_range & may_be_closer)
    )

    candidates = requests.unionByName(
        initial.drop("asked").unionByName(refined), allowMissingColumns=True
    )
    best_match_aggs = F.min_by("driver_id", "chord").alias("driver_id"), F.min(
        "chord"
    ).alias("chord")
    return candidates.groupBy(*_REQUEST).agg(*best_match_aggs)


def _curve_position() -> Column:
    bits = (
        f"shiftleft(floor({axis} * {_CURVE_STEPS}) & {1 << bit}, {2 * bit + axis_index})"
        for axis_index, axis in enumerate(_AXES)
        for bit in range(_CURVE_BITS)
    )
    return F.expr(" | ".join(bits))


def _slot_offset_us(lookback: timedelta) -> Column:
    """Return the event's offset in microseconds from the start of its search group's slot."""
    return F.unix_micros("event_time") - F.col("slot") * micros(lookback)


def _answer(searches: DataFrame, reach: float, lookback: timedelta) -> DataFrame:
    """Return each request with the ``driver_id`` and ``chord`` distance of the nearest ping in the same ``task``."""
    schema = searches.select(
        *_REQUEST, "driver_id", F.lit(None).cast("double").alias("chord")
    ).schema
    partitioned = searches.repartition(
        get_shuffle_partitions(searches.sparkSession), "task"
    )
    grouped = partitioned.sortWithinPartitions("task", "slot").withColumn(
        "moment", _slot_offset_us(lookback)
    )
    return grouped.mapInArrow(
        partial(_find_nearest_in_batches, reach=reach, lifetime=micros(lookback)),
        schema,
    )


def _find_nearest_in_batches(
    batches: Iterator[pa.RecordBatch], reach: float, lifetime: int
) -> Iterator[pa.RecordBatch]:
    for table in _align_batches_to_searches(batches):
        keys = np.column_stack([table["task"].to_numpy(), table["slot"].to_numpy()])
        search_ids = np.concatenate(
            [[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]
        )
        coords = np.column_stack([table[axis].to_numpy() for axis in _AXES])
        offsets_us = table["moment"].to_numpy()
        ping_mask = table["driver_id"].is_valid().to_numpy()

        tree = PingTree(
            search_ids[ping_mask],
            coords[ping_mask],
            offsets_us[ping_mask],
            lifetime,
            reach,
        )
        indices, distances = tree.nearest(
            search_ids[~ping_mask], coords[~ping_mask], offsets_us[~ping_mask]
        )
        drivers = (
            table["driver_id"]
            .filter(ping_mask)
            .take(pa.array(indices, mask=indices < 0))
        )
        matches = (
            table.select(_REQUEST)
            .filter(~ping_mask)
            .append_column("driver_id", drivers)
        )
        yield from matches.append_column(
            "chord", pa.array(distances, mask=indices < 0)
        ).to_batches()


def _align_batches_to_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no search group is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        task_keys = batch["task"].to_numpy()
        last_group_start = int(np.searchsorted(task_keys, task_keys[-1]))
        if last_group_start > 0:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)
