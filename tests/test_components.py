"""Tests that connected components converges in few iterations regardless of graph topology."""

from collections import Counter
from random import Random

from ridetide.operators.components import connected_components
from ridetide.sources.scratch import materialize


def test_long_chain_and_star_graphs_converge_in_few_iterations(spark):
    chain = Random(1).sample(range(1000), 1000)
    checkpoints = []
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(5001, 7000)],
        (9000, 9001),
        (9001, 9000),
        (9, 9),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labels = dict(
        connected_components(
            edges_df, lambda df: checkpoints.append(df) or materialize(df)
        ).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [2, 1000, 2000]
    assert (
        all(labels[component] == component for component in labels.values())
        and len(checkpoints) < 40
    )
