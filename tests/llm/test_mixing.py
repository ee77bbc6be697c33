"""Tests that mixing keeps each source within one block of its weighted share at every slot."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetide.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    compute_temperature_targets,
)
from ridetide.session import session_settings
from tests.llm.corpora import corpus, make_edge_case_documents, with_conflicting_columns


def compute_max_lag(schedule: list, weights: dict) -> Fraction:
    counts, lag = Counter(), Fraction(0)
    for slots, source in enumerate(schedule, 1):
        counts[source] += 1
        lag = max(
            lag,
            *[
                abs(counts[name] - Fraction(slots * w, sum(weights.values())))
                for name, w in weights.items()
            ]
        )
    return lag


def sources(spark, **doc_counts: int):
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    return corpus(
        spark,
        [
            (n, "x" * Random(n).randint(1, 60), None, name)
            for n, name in enumerate(names)
        ],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_lag_is_less_than_one_block(shares):
    schedule = sorted(
        (slot, source)
        for source, slots in enumerate(earliest_deadline_first(shares))
        for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    assert (
        compute_max_lag([source for _, source in schedule], dict(enumerate(shares))) < 1
    )


def test_documents_interleave_within_scheduling_windows_and_repeat_across_epochs(spark):
    weights = {"big": 7, "mid": 2, "small": 1}
    docs_df = sources(spark, big=500, mid=60, small=12, unlisted=5)
    rows = mix_sources(
        docs_df, weights, total=300, block_size=1, max_epochs=3, size=F.lit(1)
    ).collect()
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.slot for row in selected_rows] == list(range(300))
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert compute_max_lag([row.source for row in selected_rows], weights) < 1
    assert Counter(row.epoch for row in selected_rows if row.source == "small") == {
        0: 12,
        1: 12,
        2: 6,
    }
    assert Counter(row.source for row in rows if not row.selected) == {
        "big": 290,
        "unlisted": 5,
    }


def test_exhausted_source_leaves_its_slots_empty(spark):
    mixed_df = mix_sources(
        sources(spark, a=10, b=2),
        {"a": 1, "b": 1},
        total=8,
        block_size=1,
        size=F.lit(1),
    )
    source_by_slot = dict(
        mixed_df.filter("selected").select("slot", "source").collect()
    )
    assert source_by_slot == {0: "a", 1: "b", 2: "a", 3: "b", 4: "a", 6: "a"}


def test_text_volume_matches_targets_regardless_of_partitioning(spark):
    docs_df = sources(spark, hot=3000, a=400, b=100, stray=1)
    targets = compute_temperature_targets(docs_df)
    rows = (
        mix_sources(docs_df, targets, sum(targets.values()), block_size=100)
        .filter("selected")
        .collect()
    )
    for source, target in targets.items():
        assert sum(
            len(row.text) for row in rows if row.source == source
        ) == pytest.approx(target, abs=260)
    assert len({row.position for row in rows}) == len(rows) < 3000

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = mix_sources(
            docs_df.repartition(5), targets, sum(targets.values()), block_size=100
        ).filter("selected")
        assert sorted(rerun_df.collect()) == sorted(rows)


def test_edge_case_rows_get_unique_positions(spark):
    weights = {None: 0.1, "a": 0.5, "b": 0.2, "c": 0.2}
    rows = mix_sources(
        with_conflicting_columns(corpus(spark, make_edge_case_documents())),
        weights,
        total=10**7,
    ).collect()
    assert len({row.position for row in rows if row.selected}) == len(
        make_edge_case_documents()
    )
    assert {row.size for row in rows} == {"mine"}


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(sources(spark, a=1), {"a": -1}, total=1)
