"""Outbreak detection: connected components of hotspots that are adjacent in space or time."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions import floor_div, grid
from ridetide.functions.clock import window_index, window_start_from_index
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.sources.scratch import materialize

# Windows per block. With the grid's 234 cells, this bounds the graph size per task regardless of outbreak size.
BLOCK_LENGTH = 288


def find_hotspot_outbreaks(
    prices: DataFrame,
    rule: PricingRule = STANDARD_RULE,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Return each hotspot on the grid with its outbreak's first hotspot, size and distinct zone count.

    Hotspots are adjacent when their grid rows, grid columns and windows each differ by at most one.
    """
    if block_length < 3:
        raise ValueError(
            "block_length must be at least 3, so that no node appears in more than two blocks"
        )
    node_id = (
        window_index("window_start", rule.window) * grid.CELLS
        + grid.zone_to_cell_index()
    )
    hotspots_df = prices.where(F.col("is_hotspot") & grid.is_grid_code()).select(
        node_id.alias("node")
    )
    components_df = _find_connected_components(
        _build_adjacency_edges(materialize(hotspots_df)), block_length
    )

    outbreaks_df = components_df.groupBy("label").agg(
        F.count("*").alias("outbreak_size"),
        F.count_distinct(_cell_index("node")).alias("outbreak_zones"),
    )
    return components_df.join(outbreaks_df, "label").select(
        window_start_from_index(floor_div("node", grid.CELLS), rule.window).alias(
            "window_start"
        ),
        grid.cell_index_to_zone(_cell_index("node")).alias("zone_id"),
        window_start_from_index(floor_div("label", grid.CELLS), rule.window).alias(
            "origin_window_start"
        ),
        grid.cell_index_to_zone(_cell_index("label")).alias("origin_zone"),
        "outbreak_size",
        "outbreak_zones",
    )


def _cell_index(node_col: str) -> Column:
    return F.pmod(node_col, F.lit(grid.CELLS))


def _build_adjacency_edges(hotspots: DataFrame) -> DataFrame:
    """Build edges from each hotspot to itself and its higher-numbered neighbours; ``place`` is its window index."""
    forward_offsets = [
        F.struct(
            F.lit(dt).alias("later"), F.lit(dy).alias("north"), F.lit(dx).alias("east")
        )
        for dt, dy, dx in product((-1, 0, 1), repeat=3)
        if (dt, dy, dx) >= (0, 0, 0)
    ]
    row = floor_div(_cell_index("node"), grid.COLS) + F.col("north")
    col = _cell_index("node") % grid.COLS + F.col("east")
    window_no = floor_div("node", grid.CELLS)
    candidates_df = (
        hotspots.select("node", F.inline(F.array(*forward_offsets)))
        .where(row.between(0, grid.ROWS - 1) & col.between(0, grid.COLS - 1))
        .select(
            window_no.alias("place"),
            F.col("node").alias("one"),
            ((window_no + F.col("later")) * grid.CELLS + row * grid.COLS + col).alias(
                "other"
            ),
        )
    )
    return candidates_df.join(hotspots.toDF("other"), "other", "left_semi")


def _find_connected_components(links: DataFrame, block_length: int) -> DataFrame:
    """Return each ``node`` in ``links`` with the minimum node ID of its connected component as ``label``.

    Edges only span adjacent ``place`` values, so each block of them is labelled independently. A node on a block
    boundary gets two labels, which form an edge in a much smaller contracted graph where ``place`` is the block.
    The number of passes is therefore logarithmic in the length of the history, regardless of graph diameter.
    """
    blocks_df = links.select(
        floor_div("place", block_length).alias("block"), "one", "other"
    )
    labelled_df = blocks_df.groupBy("block").applyInPandas(
        _label_block, "block long, node long, label long"
    )
    nodes_df = materialize(
        labelled_df.groupBy("node").agg(
            F.min("block").alias("place"),
            F.min("label").alias("one"),
            F.max("label").alias("other"),
        )
    )
    cross_block_edges_df = nodes_df.where(F.col("one") != F.col("other"))
    if cross_block_edges_df.isEmpty():
        return nodes_df.select("node", F.col("one").alias("label"))
    merged_df = _find_connected_components(
        cross_block_edges_df, block_length
    ).withColumnRenamed("node", "one")
    return nodes_df.join(merged_df, "one", "left").select(
        "node", F.coalesce("label", "one").alias("label")
    )


def _label_block(links: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoints = np.unique(
        np.concatenate([links["one"], links["other"]]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    src, dst = endpoints.reshape(2, -1)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return pd.DataFrame(
        {"block": links["block"].iloc[0], "node": nodes, "label": nodes[parent]}
    )
